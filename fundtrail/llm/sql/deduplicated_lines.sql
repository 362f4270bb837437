WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), windows AS (
    SELECT doc_id, line_no,
           line || chr(10) || lead(line) OVER w || chr(10) || lead(line, 2) OVER w AS content
    FROM lines WINDOW w AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    SELECT doc_id, line_no FROM windows WHERE regexp_matches(content, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1
), covered AS (
    SELECT DISTINCT doc_id, line_no + unnest([0, 1, 2]) AS line_no, true AS is_removed FROM later
)
SELECT doc_id, count(*) AS n_lines, count(is_removed) AS n_removed,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '') AS text
FROM lines LEFT JOIN covered USING (doc_id, line_no)
GROUP BY doc_id
