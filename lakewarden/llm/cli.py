"""The corpus operators as commands. Each reads a Parquet table and writes its whole result to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lakewarden.llm.chat_layouts import to_json_records
from lakewarden.llm.chat_template import format_chats
from lakewarden.llm.decontamination import Search, drop_contaminated
from lakewarden.llm.exact_dedup import drop_exact_duplicates
from lakewarden.llm.jaccard_join import drop_near_duplicates
from lakewarden.llm.language_id import fit_language_identifier, identify_languages
from lakewarden.llm.language_model import fit_language_model, score_texts
from lakewarden.llm.packing import pack_pieces, assemble_sequences
from lakewarden.llm.quality import THRESHOLD, drop_low_quality, fit_quality
from lakewarden.llm.queries import SEQUENCE_LENGTH
from lakewarden.llm.secret_scan import scan_secrets
from lakewarden.llm.shingles import Likeness
from lakewarden.llm.token_counts import count_tokens
from lakewarden.llm.token_pieces import tokenize_into_pieces
from lakewarden.session import build_session
from lakewarden.sources.files import SharedPath
from lakewarden.sources.scratch import releasing


def _quality(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Learn from the labelled documents, and keep those that score as good."""
    labels = documents.sparkSession.read.parquet(args.labels)
    return drop_low_quality(documents, fit_quality(documents, labels), args.threshold)


def _exact_dedup(documents: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Keep one document of each text, taking any run of white space as one space."""
    return drop_exact_duplicates(documents)


def _near_dedup(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(documents, Likeness(args.words, args.percent))


def _decontaminate(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that hold no item of a benchmark."""
    benchmark = documents.sparkSession.read.parquet(args.benchmark)
    return drop_contaminated(documents, benchmark, Search(radius=args.radius))


def _redact(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List each document's secrets, and give its text with those masked."""
    return scan_secrets(documents, args.ranks, mask=args.mask)


def _languages(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Learn from the documents that have a `lang`, and label every document and its stretches of words."""
    return identify_languages(
        documents, fit_language_identifier(_load_training_documents(documents, args))
    )


def _score(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Give each document's log10 probability under a hidden Markov language model."""
    return score_texts(
        documents, fit_language_model(_load_training_documents(documents, args))
    )


def _count_tokens(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Count each document's tokens under a unigram vocabulary."""
    return count_tokens(documents, args.model, args.compare_encoder)


def _pack(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return assemble_sequences(
        pack_pieces(
            tokenize_into_pieces(documents, args.tokenizer, args.length, args.end_id),
            args.length,
        )
    )


def _chats(records: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Write chat records of any known layout as training text with a loss mask."""
    return format_chats(to_json_records(records, args.id_column, args.position_column))


def _load_training_documents(
    documents: DataFrame, args: argparse.Namespace
) -> DataFrame:
    return documents.sparkSession.read.parquet(args.train) if args.train else documents


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m lakewarden.llm", description=__doc__
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def job(run: Callable) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.add_argument("input", help="path of the table to read")
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(run=run)
        return command

    quality = job(_quality)
    quality.add_argument(
        "--labels", required=True, help="a table with doc_id and quality, 0 or 1"
    )
    quality.add_argument(
        "--threshold", type=float, default=THRESHOLD, help="the least score that stays"
    )
    job(_exact_dedup)
    near = job(_near_dedup)
    near.add_argument(
        "--words", type=int, default=Likeness.words, help="words per shingle"
    )
    near.add_argument(
        "--percent",
        type=int,
        default=Likeness.percent,
        help="the least Jaccard similarity that links",
    )
    decontaminate = job(_decontaminate)
    decontaminate.add_argument(
        "--benchmark", required=True, help="a table with item_id and text"
    )
    decontaminate.add_argument(
        "--radius",
        type=int,
        default=Search.radius,
        help="bits in which candidates may differ",
    )
    redact = job(_redact)
    redact.add_argument("--ranks", required=True, help="a tiktoken rank file")
    redact.add_argument(
        "--mask", default="[SECRET]", help="what stands in place of a secret"
    )
    for learner in (_languages, _score):
        job(learner).add_argument(
            "--train", help="the documents to learn from; otherwise the input"
        )
    counting = job(_count_tokens)
    counting.add_argument("--model", required=True, help="a SentencePiece model file")
    counting.add_argument(
        "--compare-encoder",
        action="store_true",
        help="add the count by the file's own encoder",
    )
    packing = job(_pack)
    packing.add_argument(
        "--tokenizer", required=True, help="a file of the tokenizers library"
    )
    packing.add_argument(
        "--length",
        type=int,
        default=SEQUENCE_LENGTH,
        help="the most tokens in a sequence",
    )
    packing.add_argument(
        "--end-id", type=int, default=0, help="the id that closes each document"
    )
    chats = job(_chats)
    chats.add_argument(
        "--id-column", default="conv_id", help="the column that names a conversation"
    )
    chats.add_argument(
        "--position-column", help="the column that orders its rows, if it has several"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Its intermediate tables are removed when it ends."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(f"lakewarden {args.command}")
    # The write would refuse it too, but only after all the work.
    if SharedPath(spark, args.output).exists():
        parser.error(f"{args.output} already exists")
    with releasing(spark):
        args.run(spark.read.parquet(args.input), args).write.parquet(args.output)
