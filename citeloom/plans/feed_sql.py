"""DuckDB reference SQL for the feed queries."""

EXTRACTED_LINKS = r"""
SELECT base_url, replace(regexp_replace(value, '^["'']|["'']$', '', 'g'), '&amp;', '&') AS href,
       count(*) AS n_anchors, min(polled_at) AS first_seen, max(polled_at) AS last_seen
FROM (SELECT base_url, polled_at,
             unnest(regexp_extract_all(
                 regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                 '(?is)<a\s(?:[^>]*?\s)??href\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1)) AS value
      FROM listing_polls)
GROUP BY ALL
"""

_NEW_LINKS_SQL = f"""
SELECT base_url, href AS file_name, base_url || href AS url, first_seen
FROM ({EXTRACTED_LINKS}) links
ANTI JOIN link_ledger ON link_ledger.file_name = href
WHERE ends_with(href, '.xml.gz')
"""

UNPROCESSED_LINKS = f"SELECT base_url, file_name, url FROM ({_NEW_LINKS_SQL})"

ANNOUNCED_FILES = f"""
SELECT file_name, url, first_seen
FROM ({_NEW_LINKS_SQL})
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY first_seen, base_url) = 1
"""

DECODED_MESSAGES = """
SELECT msg_partition, msg_offset, url, string_split(url, '/')[-1] AS file_name,
       left(file_name, length(file_name) - 7) AS source_file
FROM (SELECT DISTINCT msg_partition, msg_offset, try(decode(msg_value)) AS url FROM link_messages)
WHERE ends_with(url, '.xml.gz')
"""

FEED_RECONCILIATION = f"""
SELECT file_name, bool_or(station = 'listing') AS listed, bool_or(station = 'ledger') AS in_ledger,
       count(*) FILTER (station = 'topic') AS n_messages, bool_or(station = 'landing') AS landed
FROM (SELECT href AS file_name, 'listing' AS station FROM ({EXTRACTED_LINKS})
      UNION ALL SELECT file_name, 'ledger' FROM link_ledger
      UNION ALL SELECT file_name, 'topic' FROM ({DECODED_MESSAGES})
      UNION ALL SELECT file_name, if(content <> ''::BLOB, 'landing', 'empty') FROM citation_files)
WHERE ends_with(file_name, '.xml.gz')
GROUP BY ALL
"""

DOWNLOAD_DELAYS = f"""
SELECT file_name, announced_at, landed_at, epoch_us(landed_at) - epoch_us(announced_at) AS delay_us,
       CASE WHEN delay_us <= 60_000_000 THEN 'on_time'
            WHEN delay_us IS NOT NULL THEN 'late' ELSE 'missing' END AS status
FROM (SELECT file_name, min(sent_at) AS announced_at
      FROM ({DECODED_MESSAGES}) JOIN link_messages USING (msg_partition, msg_offset)
      GROUP BY ALL)
LEFT JOIN (FROM citation_files WHERE content <> ''::BLOB) USING (file_name)
"""
