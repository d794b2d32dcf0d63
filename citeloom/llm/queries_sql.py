"""DuckDB reference SQL for testing two corpus queries, written without indexes or prefilters."""

BENCHMARK_OVERLAP = r"""
WITH items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS n,
           unnest(list_transform(range(1, greatest(len(words) - 9, 1) + 1),
                                 lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM items WHERE len(words) > 0
), doc_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs
), doc_runs AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM doc_words
), doc_windows AS (
    SELECT doc_id, i, n, array_to_string(run[1:n], ' ') AS phrase
    FROM doc_runs JOIN (SELECT DISTINCT n FROM item_windows) ON n <= len(run)
), hits AS (
    SELECT doc_id, item_id, unnest(range(i, i + n)) AS place
    FROM doc_windows JOIN item_windows USING (n, phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

URL_VERDICTS = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           lower(regexp_extract(coalesce(url, ''), '://([^#]*)', 1)) AS address
    FROM pages
), matched AS (
    SELECT page_id, host, path, regexp_extract_all(address, '[a-z0-9]+') AS tokens,
           CASE WHEN '.' || host LIKE '%.www.example.com' AND path LIKE '/en/%'
                    THEN 'www.example.com/en/'
                WHEN '.' || host LIKE '%.example.com' AND path LIKE '/en/%' THEN 'example.com/en/'
                WHEN '.' || host LIKE '%.net' AND path LIKE '/es/%' THEN 'net/es/'
                WHEN '.' || host LIKE '%.net' AND path LIKE '/fr/%' THEN 'net/fr/'
                WHEN '.' || host LIKE '%.com' AND path LIKE '/%' THEN 'com/' END AS rule,
           CASE WHEN regexp_matches(address, '(^|[^a-z0-9])sessionid=') THEN '^sessionid='
                WHEN address LIKE '%/wp-admin/%' THEN '/wp-admin/'
                WHEN 'viagra' IN tokens THEN '^viagra^'
                WHEN 'casino' IN tokens THEN '^casino^'
                WHEN 'poker' IN tokens THEN '^poker^'
                WHEN 'pills' IN tokens THEN '^pills^'
                WHEN regexp_matches(address, '/login($|[^a-z0-9])') THEN '/login^'
                WHEN 'porn' IN tokens THEN '^porn^'
                WHEN 'bets' IN tokens THEN '^bets^'
                WHEN 'xxx' IN tokens THEN '^xxx^'
                WHEN address LIKE '%.exe' THEN '.exe|' END AS pattern
    FROM parts
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('com/', 'www.example.com/en/') THEN 'allow'
            WHEN coalesce(rule, pattern) IS NOT NULL THEN 'block' ELSE 'allow' END AS verdict,
       pattern
FROM matched
"""
