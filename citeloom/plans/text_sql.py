"""Text queries in DuckDB SQL. Token lists are exploded into ``(doc_id, pos, token)`` rows."""

_WHITESPACE_CHARS = r"\t-\r\x85\p{Z}"

LABELLED_CORPUS = """
SELECT doc_id, article_title AS title, pub_types AS category,
       (dense_rank() OVER (ORDER BY pub_types) - 1)::INT AS label
FROM articles
WHERE pub_types <> '' AND article_title <> ''
"""

CATEGORY_SIZES = (
    f"SELECT category, count(*) AS n_docs, label FROM ({LABELLED_CORPUS}) GROUP BY ALL"
)
TITLES_BY_CATEGORY = f"SELECT doc_id, category, title FROM ({LABELLED_CORPUS})"
RESEARCH_PAPER_TITLES = f"""
SELECT doc_id, title FROM ({LABELLED_CORPUS}) WHERE category = 'Research Paper'
"""

SCRUBBED_TITLES = f"""
SELECT doc_id,
       coalesce(article_title, '')
           .regexp_replace('[^{_WHITESPACE_CHARS}]*@[^{_WHITESPACE_CHARS}]*[{_WHITESPACE_CHARS}]?', '', 'g')
           .regexp_replace('[{_WHITESPACE_CHARS}]+', ' ', 'g')
           .replace('''', '') AS scrubbed
FROM articles
"""


def _words(source_sql: str, column: str) -> str:
    tokens_expr = rf"regexp_extract_all(strip_accents(lower({column})), '[\p{{L}}_]+')"
    return f"""
    SELECT *
    FROM (SELECT doc_id, generate_subscripts(runs, 1) AS pos, unnest(runs) AS token
          FROM (SELECT doc_id, {tokens_expr} AS runs FROM ({source_sql})))
    WHERE length(token) BETWEEN 2 AND 15 AND NOT starts_with(token, '_')
    """


def _token_lists_sql(table: str, output_col: str = "tokens") -> str:
    return f"""
    SELECT doc_id, coalesce(items, []) AS {output_col}
    FROM articles
    LEFT JOIN (SELECT doc_id, list(token ORDER BY pos) AS items FROM {table} GROUP BY ALL)
    USING (doc_id)
    """


def _token_lists_with_removed_count_sql(table: str, count_col: str) -> str:
    return f"""
    SELECT doc_id, tokens, (len(original) - len(tokens))::INT AS {count_col}
    FROM ({_token_lists_sql(table)}) JOIN ({_token_lists_sql("words", "original")}) USING (doc_id)
    """


def _remove_stop_words_sql(table: str) -> str:
    return f"""
    SELECT * FROM {table} WHERE token NOT IN (SELECT word FROM stop_words WHERE list_name = 'topic')
    """


def _adjacent_pairs_sql(table: str) -> str:
    return f"""
    SELECT doc_id, row_number() OVER title AS pos, token AS word_a, lead(token) OVER title AS word_b
    FROM {table}
    WINDOW title AS (PARTITION BY doc_id ORDER BY {table}.pos)
    """


def _score_phrases_sql(table: str) -> str:
    return f"""
    WITH singles AS (SELECT token, count(*) AS n FROM {table} GROUP BY ALL),
    pairs AS (SELECT word_a, word_b, count(*) AS n_pair
              FROM ({_adjacent_pairs_sql(table)}) WHERE word_b IS NOT NULL GROUP BY ALL),
    size AS (SELECT (SELECT count(*) FROM singles) + (SELECT count(*) FROM pairs) AS v)
    SELECT word_a, word_b, a.n AS n_a, b.n AS n_b, n_pair, (n_pair - 5) * v / (a.n * b.n) AS score
    FROM size, pairs JOIN singles a ON a.token = word_a JOIN singles b ON b.token = word_b
    WHERE score > 100
    """


def _merge_phrases_sql(table: str, phrases_table: str) -> str:
    """Build SQL that merges phrase pairs greedily from left to right, skipping overlaps."""
    return f"""
    WITH marked AS (
        SELECT *, (pos - coalesce(max(if(score IS NULL, pos, NULL)) OVER title, 0)) % 2 = 1 AS opens
        FROM ({_adjacent_pairs_sql(table)}) LEFT JOIN {phrases_table} USING (word_a, word_b)
        WINDOW title AS (PARTITION BY doc_id ORDER BY pos))
    SELECT doc_id, pos, if(opens, word_a || '_' || word_b, word_a) AS token
    FROM marked
    QUALIFY NOT lag(opens, 1, false) OVER (PARTITION BY doc_id ORDER BY pos)
    """


def _lemmatize_sql(table: str) -> str:
    return f"""
    SELECT doc_id, {table}.pos, coalesce(nullif(lemma, ''), {table}.token) AS token
    FROM {table} LEFT JOIN lexicon ON lexicon.token = {table}.token
    WHERE lexicon.token IS NULL OR lexicon.pos IN ('NOUN', 'ADJ', 'VERB', 'ADV')
    """


_LEMMA_TEXTS = (
    "SELECT doc_id, string_agg(token, ' ' ORDER BY pos) AS text FROM based GROUP BY ALL"
)

_WORDS_CTE = f"WITH words AS ({_words(SCRUBBED_TITLES, 'scrubbed')})"
_BIGRAMS_CTE = f"{_WORDS_CTE}, bigrams AS ({_score_phrases_sql('words')})"
_MERGED_BIGRAMS_CTE = (
    f"{_BIGRAMS_CTE}, paired AS ({_merge_phrases_sql('words', 'bigrams')})"
)
_TRIGRAMS_CTE = f"{_MERGED_BIGRAMS_CTE}, trigrams AS ({_score_phrases_sql('paired')})"
_PREPARED_CTE = f"""
{_TRIGRAMS_CTE},
content AS ({_remove_stop_words_sql("words")}),
once AS ({_merge_phrases_sql("content", "bigrams")}),
twice AS ({_merge_phrases_sql("once", "bigrams")}),
thrice AS ({_merge_phrases_sql("twice", "trigrams")}),
based AS ({_lemmatize_sql("thrice")}),
split_again AS ({_words(_LEMMA_TEXTS, "text")}),
prepared AS ({_remove_stop_words_sql("split_again")})
"""
_DICTIONARY_CTE = f"""
{_PREPARED_CTE},
dictionary AS (
    SELECT token AS term, row_number() OVER (ORDER BY min(doc_id), token) - 1 AS term_id,
           count(DISTINCT doc_id) AS doc_freq, count(*) AS n_uses
    FROM prepared
    GROUP BY token)
"""

TITLE_TOKENS = f"{_WORDS_CTE} {_token_lists_sql('words')}"
TOKENS_WITHOUT_STOP_WORDS = f"""
{_WORDS_CTE}, content AS ({_remove_stop_words_sql("words")}) {_token_lists_with_removed_count_sql("content", "n_removed")}
"""
PHRASE_SCORES = f"{_BIGRAMS_CTE} SELECT * FROM bigrams"
MERGED_PHRASES = (
    f"{_MERGED_BIGRAMS_CTE} {_token_lists_with_removed_count_sql('paired', 'n_merges')}"
)
TRIGRAM_PHRASES = f"{_TRIGRAMS_CTE} SELECT * FROM trigrams"
CONTENT_LEMMAS = f"{_WORDS_CTE}, based AS ({_lemmatize_sql('words')}) {_token_lists_sql('based', 'lemmas')}"
PREPARED_TITLES = f"{_PREPARED_CTE} {_token_lists_sql('prepared')}"
DICTIONARY = f"{_DICTIONARY_CTE} SELECT * FROM dictionary"
BAG_OF_WORDS = f"""
{_DICTIONARY_CTE}
SELECT doc_id, term_id, count(*)::INT AS n
FROM prepared JOIN dictionary ON term = token
GROUP BY ALL
"""

_TFIDF_CTE = rf"""
WITH corpus AS ({LABELLED_CORPUS}),
counts AS (
    SELECT doc_id, term, count(*) AS n
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(title), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
          FROM corpus)
    WHERE term NOT IN (SELECT word FROM stop_words WHERE list_name = 'tfidf')
    GROUP BY ALL),
vocabulary AS (
    SELECT term, count(*) AS doc_freq,
           ln((SELECT 1 + count(*) FROM corpus) / (1 + count(*))) + 1 AS idf
    FROM counts
    GROUP BY term)
"""

TFIDF_VOCABULARY = f"{_TFIDF_CTE} SELECT * FROM vocabulary"
TFIDF_WEIGHTS = f"""
{_TFIDF_CTE}
SELECT doc_id, term, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY doc_id)) AS weight
FROM counts JOIN vocabulary USING (term)
"""
