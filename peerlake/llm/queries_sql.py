"""DuckDB SQL reference implementations of two queries. Input tables must have unique ids."""

ARCHIVE_ROUND_TRIP = """
WITH records AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS in_hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       -- Ten hexadecimal digits are eight of base 32.
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + (
               (('0x' || substr(in_hex, n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) & 31
           ), 1)
           FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM records
"""

# Checking runs of up to three lines is sufficient, since they cover any longer repeated run.
REPEATED_LINE_RUNS = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), raw AS (
    SELECT doc_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place FROM split
), trimmed AS (
    SELECT *, regexp_replace(part, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS line FROM raw
), numbered AS (
    SELECT *, count(*) FILTER (place > 1 AND line != '')
              OVER (PARTITION BY doc_id ORDER BY place) AS number
    FROM trimmed
), ahead AS (
    SELECT doc_id, number, list(line) OVER (
        PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS lines
    FROM numbered
    WHERE line != ''
), copies AS (
    SELECT doc_id, number, size
    FROM (SELECT *, unnest(range(1, len(lines) + 1)) AS size FROM ahead)
    QUALIFY row_number() OVER (PARTITION BY lines[:size] ORDER BY doc_id, number) > 1
        AND (size = 3 OR length(array_to_string(lines[:size], '')) >= 200
             OR count(*) OVER (PARTITION BY lines[:size]) >= 3)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(number, number + size)) AS number, true AS gone FROM copies
), shortened AS (
    SELECT doc_id,
           coalesce(list_sort(list(DISTINCT number::INTEGER) FILTER (gone)), []) AS removed_lines,
           coalesce(string_agg(part, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS kept
    FROM numbered LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id,
       len(removed_lines) AS n_removed_lines,
       length(coalesce(text, '')) - length(kept) AS removed_chars,
       removed_lines,
       if(text IS NULL, NULL, kept) AS text
FROM documents JOIN shortened USING (doc_id)
"""
