WITH moments AS (
    SELECT DISTINCT src_ip, detected_at FROM {{attributable_alerts}}
), networks AS (
    -- An address or block as the binary digits of its prefix.
    SELECT written, left(
            array_to_string([lpad(bin(octet::INT), 8, '0') FOR octet IN split(split_part(written, '/', 1), '.')], ''),
            coalesce(try_cast(split_part(written, '/', 2) AS INT), 32)
        ) AS bits
    FROM (SELECT src_ip AS written FROM moments WHERE src_ip NOT LIKE '%/%' UNION SELECT cidr FROM threat_feed)
    WHERE regexp_full_match(written, {{ipv4_pattern}} || '(/(3[0-2]|[12]\d|\d))?')
), applying AS (
    SELECT DISTINCT src_ip, detected_at, indicator_id, cidr, category, confidence, len(block.bits) AS prefix_length
    FROM threat_feed AS entry
    JOIN networks AS block ON block.written = cidr
    JOIN networks AS address ON starts_with(address.bits, block.bits)
    JOIN moments ON address.written = src_ip AND src_ip NOT LIKE '%/%' AND received_at <= detected_at
    WHERE NOT withdrawn AND NOT EXISTS (
        FROM threat_feed AS other
        WHERE other.indicator_id = entry.indicator_id AND other.received_at <= detected_at
            AND (other.revision, other.received_at) > (entry.revision, entry.received_at)
    )
)
SELECT src_ip, detected_at, count(indicator_id) OVER moment AS matches, indicator_id, cidr, category, confidence
FROM moments LEFT JOIN applying USING (src_ip, detected_at)
WINDOW moment AS (PARTITION BY src_ip, detected_at)
QUALIFY row_number() OVER (moment ORDER BY prefix_length DESC, confidence DESC NULLS LAST, indicator_id) = 1
