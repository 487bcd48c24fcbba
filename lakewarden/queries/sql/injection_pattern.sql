-- The injection signatures as one pattern. The s is spelled out, or this dialect would let a long s match it too.
'(?i)''\s*or\s*''?1''?\s*=\s*''?1|union\s+(?-i:[sS])elect|--|;\s*drop\s+table'
