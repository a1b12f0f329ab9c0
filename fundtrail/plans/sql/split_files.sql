-- Each distinct file as a list of records, each a list of unquoted fields.
WITH files AS (
    SELECT DISTINCT *, regexp_replace(body, '^\x{FEFF}', '') || chr(10) AS text,
           '(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?' AS field
    FROM holdings_files
), lines AS (
    SELECT *, list_filter(regexp_extract_all(text, '(' || field || '(?:,' || field || ')*)[\r\n]', 1),
                          lambda line: NOT regexp_full_match(line, '[ \t]*')) AS lines
    FROM files
)
SELECT file_id, etf_code, date_of_pull, landed_at, body IS NOT NULL AS has_body,
       regexp_full_match(text, '(?:' || field || '[,\r\n])*') AS quotes_close,
       list_transform(lines, lambda line: list_transform(
           regexp_extract_all(line || ',', '((?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?),', 1),
           lambda f: CASE WHEN starts_with(f, '"')
                          THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                               || regexp_replace(f, '^"(?:[^"]|"")*"', '')
                          ELSE f END)) AS records
FROM lines
