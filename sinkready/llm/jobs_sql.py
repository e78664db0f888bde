"""DuckDB reference queries for the parts of the corpus job results that can be expressed in SQL."""

REPEATED_LINES = r"""
    WITH split AS (SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents),
    windows AS (
        SELECT doc_id, start, array_to_string(lines[start + 1 : start + 3], chr(10)) AS content
        FROM split, unnest(range(len(lines) - 2)) AS starts(start)
    ),
    repeats AS (
        SELECT doc_id, start FROM windows
        WHERE regexp_matches(content, '[^\x20\x09-\x0D]')
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
    ),
    covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 3)) AS line FROM repeats),
    runs AS (
        SELECT doc_id, list(line) AS gone, {'start': min(line), 'stop': max(line) + 1} AS span
        FROM (SELECT *, line - row_number() OVER (PARTITION BY doc_id ORDER BY line) AS run FROM covered)
        GROUP BY doc_id, run
    ),
    removed AS (SELECT doc_id, flatten(list(gone)) AS gone, list(span ORDER BY span) AS spans FROM runs GROUP BY doc_id)
    SELECT doc_id,
           CASE WHEN gone IS NULL THEN text
                ELSE coalesce(array_to_string([lines[n + 1] FOR n IN range(len(lines)) IF n NOT IN gone], chr(10)), '')
           END AS text,
           coalesce(spans, []) AS removed_spans,
           coalesce(len(lines), 0) AS n_lines,
           coalesce(len(gone), 0) AS n_removed_lines
    FROM split LEFT JOIN removed USING (doc_id)
"""

URL_RULE_MATCHES = """
    WITH addresses AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ),
    rules(domain, prefix) AS (
        VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
    )
    SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
    FROM addresses LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
    GROUP BY page_id, host, path
"""
