-- The value of `literal`, which is NULL or quoted text, taken character by character.
CASE WHEN literal <> 'NULL' THEN coalesce(array_to_string([
    CASE unit WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9) ELSE unit[-1] END
    FOR unit IN regexp_extract_all(literal[2:-2], '(?s)\\.|.')
], ''), '') END
