"""Article table queries in DuckDB SQL. Citation files are omitted, as DuckDB cannot parse them."""

from citeloom.sources.tables import ARTICLE_COLUMNS

EXPORTED_ARTICLES = f"""
SELECT source_file, {", ".join(f"nullif({name}, '') AS {name}" for name in ARTICLE_COLUMNS)}
FROM articles
"""


def _parse_date_sql(
    column: str, month_day_pattern: str = "-[0-9]{1,2}-[0-9]{1,2}"
) -> str:
    formats = "['%Y-%m-%d', '%Y-%m', '%Y-%b-%d', '%Y-%b']"
    matches_pattern = (
        f"regexp_full_match({column}, '[1-9][0-9]{{3}}{month_day_pattern}')"
    )
    return f"if({matches_pattern}, try_strptime({column}, {formats})::DATE, NULL)"


TYPED_ARTICLES = f"""
SELECT doc_id, pmid,
       {_parse_date_sql("date_completed")} AS completed_on,
       {_parse_date_sql("date_revised")} AS revised_on,
       {_parse_date_sql("pubmed_pub_date")} AS history_on,
       if(journal_pub_date = '1970-Jan-01' AND journal_volume = '0', NULL,
          {_parse_date_sql("journal_pub_date", "-([0-9]{1,2}|[A-Za-z]{3})(-[0-9]{1,2})?")}) AS issued_on,
       nullif(nullif(journal_issn, '0'), '') AS journal_issn,
       nullif(nullif(journal_volume, '0'), '') AS journal_volume,
       nullif(nullif(journal_issue, '0'), '') AS journal_issue,
       nullif(nullif(nlm_unique_id, '0'), '') AS nlm_unique_id
FROM articles
"""
