"""Report-text jobs: reading the landing folder of text files, file-name
metadata, anchored excerpts, rule labels, the balanced dataset, and
assembling report texts from extracted PDF pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopelens import config
from scopelens.functions import labeling as LB
from scopelens.operators import documents, sampling
from scopelens.operators.excerpts import first_disclosure_year_by_company as first_year
from scopelens.operators.passages import missed_disclosures
from scopelens.plans import acquire
from scopelens.sources import text_files as TF
from scopelens.sources.tables import new_work_dir, read_table


def _listing(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_files", ("path", "modified_at", "content"))


def _texts(spark: SparkSession, tables: str) -> DataFrame:
    return TF.readable_texts(_listing(spark, tables))


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "report_pages", ("file_name", "page_no", "text", "extracted_at"))


def read_text_files(spark: SparkSession, tables: str) -> DataFrame:
    """One decoded text per .txt file; undecodable files carry an error."""
    return TF.read_text_files(_listing(spark, tables))


def check_minimum_files(spark: SparkSession, tables: str, minimum: int = config.MIN_FILES) -> DataFrame:
    """One row: candidate .txt files found, the minimum and whether it is met."""
    listing = read_table(spark, tables, "text_files", ("path",))
    found = listing.where(TF.file_name(F.col("path")).endswith(".txt")).agg(
        F.countDistinct("path").alias("files_found"))
    return found.select(F.col("files_found").cast("long"), F.lit(minimum).cast("int").alias("minimum"),
                        (F.col("files_found") >= minimum).alias("passed"))


def parse_report_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Company, exchange and year from each text file's name."""
    listing = read_table(spark, tables, "text_files", ("path",))
    files = listing.where(TF.file_name(F.col("path")).endswith(".txt")).select("path").distinct()
    m = LB.parse_metadata(TF.file_name(F.col("path")))
    return files.select("path", TF.file_name(F.col("path")).alias("file_name"), m.alias("m")).select(
        "path", "file_name", "m.company_name", "m.exchange", "m.year")


def find_excerpt_anchor(spark: SparkSession, tables: str) -> DataFrame:
    """The keyword anchoring each report's excerpt and its offset."""
    staged = LB.with_excerpt(_texts(spark, tables), keep_anchor=True)
    return staged.select("path", "anchor", "anchor_offset")


def extract_excerpts(spark: SparkSession, tables: str) -> DataFrame:
    """The keyword-anchored excerpt of each readable report text."""
    return LB.with_excerpt(_texts(spark, tables)).select("path", "text_excerpt")


def label_report_files(spark: SparkSession, tables: str) -> DataFrame:
    """One labelled dataset row per readable report text file."""
    return documents.label_texts(_texts(spark, tables)).drop("listing_exchange")


def label_report_files_by_layout(spark: SparkSession, tables: str) -> DataFrame:
    """The labelled rows with the ticker as company name and the exchange code as exchange."""
    return documents.label_texts(_texts(spark, tables), layout="exchange_first").drop("listing_exchange")


def disclosure_counts_by_exchange_year(spark: SparkSession, tables: str) -> DataFrame:
    """Reports per listing exchange, year, label and rule reason."""
    return documents.disclosure_counts(documents.label_texts(_texts(spark, tables)))


def first_disclosure_year_by_company(spark: SparkSession, tables: str) -> DataFrame:
    """First disclosing report year and years seen per company."""
    return first_year(label_report_files(spark, tables))


def assemble_report_texts(spark: SparkSession, tables: str) -> DataFrame:
    """One text per report from its extracted pages, in page order."""
    return documents.assemble_texts(_pages(spark, tables))


def page_extraction_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Pages, missing and blank pages and characters per extracted document."""
    return documents.page_extraction_quality(_pages(spark, tables))


def _labelled_page_texts(spark: SparkSession, tables: str) -> DataFrame:
    texts = documents.assemble_texts(_pages(spark, tables)).select("source_file", "file_name", "text")
    return documents.label_texts(texts, key="source_file")


def disclosure_counts_from_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Disclosure counts by exchange and year over texts assembled from pages."""
    return documents.disclosure_counts(_labelled_page_texts(spark, tables))


def disclosure_rate_by_sector(spark: SparkSession, tables: str) -> DataFrame:
    """Share of disclosing reports per directory sector and report year. A company
    listed under two sectors counts in both."""
    return documents.disclosure_rates(acquire.sector_report_files(spark, tables), _labelled_page_texts(spark, tables))


def company_disclosure_register(spark: SparkSession, tables: str) -> DataFrame:
    """Per company page and report year: whether a report discloses, or why that is unknown."""
    return documents.disclosure_register(*acquire.company_report_files(spark, tables), _labelled_page_texts(spark, tables))


def find_missed_disclosures(spark: SparkSession, tables: str) -> DataFrame:
    """Per report: passages that disclose outside the one excerpt that its label rests on."""
    texts = documents.assemble_texts(_pages(spark, tables)).select("source_file", "text")
    labelled = LB.with_rule_label(LB.with_excerpt(texts)).withColumnRenamed("label", "excerpt_label")
    return missed_disclosures(labelled)


def build_balanced_dataset(spark: SparkSession, tables: str, seed: int = 42,
                           cap: int = config.CLASS_CAP, minimum: int = config.MIN_FILES) -> DataFrame:
    """The shuffled, class-balanced training dataset from the report texts.

    When fewer than ``minimum`` candidate files exist, or no text is
    readable, the result is empty and nothing should be written. Draws are a
    seeded hash of the path, so they do not depend on partitioning.
    """
    if not check_minimum_files(spark, tables, minimum).first().passed:
        return label_report_files(spark, tables).select(*BALANCED_COLUMNS).where(F.lit(False))
    # The draws read the rows several times; stored, the texts are labelled once.
    folder = new_work_dir(spark, "labelled")
    label_report_files(spark, tables).write.parquet(folder)
    rows = spark.read.parquet(folder)
    if rows.isEmpty():
        return rows.select(*BALANCED_COLUMNS)
    return sampling.balanced_dataset(rows, key="path", seed=seed, cap=cap, columns=BALANCED_COLUMNS)


BALANCED_COLUMNS = ("company_name", "exchange", "year", "text_excerpt", "label", "original_filename")


# --- reference SQL (DuckDB, tables registered as views under their names) ---

# Unicode white space as Python's str.isspace() sees it, as an RE2 class.
WHITE_SPACE_RE2 = (r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                   r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g')"


def lower_sql(expr: str) -> str:
    """Full lower-casing: DuckDB maps U+0130 to one character, Unicode to two."""
    return f"lower(replace({expr}, 'İ', 'i̇'))"


def flag_sql(expr: str, phrases) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{p}')" for p in phrases) + ")"


def rule_sql(excerpt: str) -> tuple[str, str]:
    """(label, reason) SQL expressions of the labelling rule on an excerpt."""
    low = f"lower(coalesce({excerpt}, ''))"
    f = {name: flag_sql(low, phrases) for name, phrases in config.KEYWORD_LEXICON.items()}
    current = f"({f['scope3']} AND ({f['reporting']} OR {f['environmental']}) AND NOT {f['future']})"
    reason = (f"CASE WHEN {current} THEN 'scope3_current' "
              f"WHEN ({f['scope1']} OR {f['scope2']}) AND NOT {f['scope3']} THEN 'scope12_only' "
              f"WHEN NOT ({f['scope1']} OR {f['scope2']} OR {f['scope3']}) THEN 'no_scope' ELSE 'ambiguous' END")
    return f"CAST(CASE WHEN {current} THEN 1 ELSE 0 END AS INTEGER)", reason


_P1 = r"([A-Z]+)_([A-Z]+)_([0-9]{4})\.txt"
_P2 = r"report_([0-9]+)_([A-Z]+)_([0-9]{4})\.txt"


def _meta_sql(i1: int, i2: int) -> str:
    return (f"CASE WHEN regexp_matches(file_name, '{_P1}') THEN regexp_extract(file_name, '{_P1}', {i1}) "
            f"WHEN regexp_matches(file_name, '{_P2}') THEN {'' if i2 != 1 else chr(39) + 'UNK_' + chr(39) + ' || '}"
            f"regexp_extract(file_name, '{_P2}', {i2}) ELSE 'Unknown' END")


METADATA_COLUMNS_SQL = (f"{_meta_sql(1, 1)} AS company_name, {_meta_sql(2, 2)} AS exchange, "
                        f"{_meta_sql(3, 3)} AS year")
LISTING_EXCHANGE_SQL = (f"CASE WHEN regexp_matches(file_name, '{_P1}') THEN regexp_extract(file_name, '{_P1}', 1) "
                        f"WHEN regexp_matches(file_name, '{_P2}') THEN regexp_extract(file_name, '{_P2}', 2) "
                        f"ELSE 'Unknown' END")

_ANCHOR_SQL = "CASE " + " ".join(f"WHEN instr(low, '{k}') > 0 THEN '{k}'" for k in config.ANCHOR_KEYWORDS) + " END"


def excerpt_sql(text: str = "text", low: str = "low", p: str = "p") -> str:
    nn = "chr(10) || chr(10)"
    k = f"instr(substr({low}, {p} + {config.EXCERPT_WINDOW + 1}), {nn})"
    end = f"CASE WHEN {k} > 0 THEN {p} + {config.EXCERPT_WINDOW} + {k} - 1 ELSE {p} + {config.EXCERPT_WINDOW} END"
    cap = config.EXCERPT_CAP
    return (f"CASE WHEN {p} IS NOT NULL THEN left({strip_sql(f'substr({text}, {p} + 1, {end} - {p})')}, {cap}) "
            f"WHEN length({text}) > {cap} THEN {strip_sql(f'left({text}, {cap})')} || '...' "
            f"ELSE {strip_sql(text)} END")


_FILES_CTE = r"""files AS (
  SELECT path, file_name, content FROM (
    SELECT *, regexp_extract(path, '[^/]*$') AS file_name,
           row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, content DESC) AS rn
    FROM text_files) WHERE rn = 1 AND ends_with(file_name, '.txt')),
decoded AS (
  SELECT path, file_name, regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS text FROM files)"""

_TEXTS_CTE = f"""{_FILES_CTE},
lowered AS (SELECT path, file_name, text, {lower_sql('text')} AS low FROM decoded WHERE text IS NOT NULL),
anchored AS (SELECT *, {_ANCHOR_SQL} AS anchor FROM lowered),
positioned AS (SELECT *, CAST(instr(low, anchor) - 1 AS BIGINT) AS p FROM anchored),
excerpted AS (SELECT path, file_name, anchor, p, {excerpt_sql()} AS text_excerpt FROM positioned)"""

_LABEL, _REASON = rule_sql("text_excerpt")

_LABELLED_CTE = f"""{_TEXTS_CTE},
labelled AS (
  SELECT path, {METADATA_COLUMNS_SQL}, text_excerpt, {_LABEL} AS label, {_REASON} AS reason,
         replace(file_name, '.txt', '') AS original_filename, {LISTING_EXCHANGE_SQL} AS listing_exchange
  FROM excerpted)"""

READ_TEXT_FILES_SQL = f"""WITH {_FILES_CTE}
SELECT path, file_name, text, CASE WHEN text IS NULL THEN 'invalid_utf8' END AS error FROM decoded"""

CHECK_MINIMUM_FILES_SQL = f"""SELECT CAST(count(DISTINCT path) AS BIGINT) AS files_found, CAST({config.MIN_FILES} AS INTEGER) AS minimum,
       count(DISTINCT path) >= {config.MIN_FILES} AS passed
FROM text_files WHERE ends_with(regexp_extract(path, '[^/]*$'), '.txt')"""

PARSE_REPORT_METADATA_SQL = f"""SELECT path, file_name, {METADATA_COLUMNS_SQL} FROM (
  SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name FROM text_files
  WHERE ends_with(regexp_extract(path, '[^/]*$'), '.txt'))"""

FIND_EXCERPT_ANCHOR_SQL = f"WITH {_TEXTS_CTE} SELECT path, anchor, p AS anchor_offset FROM positioned"

EXTRACT_EXCERPTS_SQL = f"WITH {_TEXTS_CTE} SELECT path, text_excerpt FROM excerpted"

LABEL_REPORT_FILES_SQL = f"""WITH {_LABELLED_CTE}
SELECT path, company_name, exchange, year, text_excerpt, label, reason, original_filename FROM labelled"""

DISCLOSURE_COUNTS_BY_EXCHANGE_YEAR_SQL = f"""WITH {_LABELLED_CTE}
SELECT listing_exchange, year, label, reason, CAST(count(*) AS BIGINT) AS reports
FROM labelled GROUP BY ALL"""

FIRST_DISCLOSURE_YEAR_BY_COMPANY_SQL = f"""WITH {_LABELLED_CTE}
SELECT company_name, exchange, CAST(count(DISTINCT year) AS BIGINT) AS years_seen,
       CAST(count(DISTINCT CASE WHEN label = 1 THEN year END) AS BIGINT) AS disclosing_years,
       CAST(min(CASE WHEN label = 1 THEN CAST(year AS INTEGER) END) AS INTEGER) AS first_year
FROM labelled WHERE regexp_matches(year, '^[0-9]{{4}}$') GROUP BY company_name, exchange"""

_KEPT_PAGES_CTE = """kept AS (
  SELECT file_name, page_no, text FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, page_no
                                 ORDER BY extracted_at DESC, text DESC NULLS LAST) AS rn
    FROM report_pages) WHERE rn = 1)"""

_ASSEMBLED_CTE = f"""{_KEPT_PAGES_CTE},
assembled AS (
  SELECT CASE WHEN contains(file_name, '.') THEN regexp_replace(file_name, '\\.[^.]*$', '') ELSE file_name END
           || '.txt' AS file_name,
         file_name AS source_file, CAST(count(*) AS BIGINT) AS pages,
         string_agg(coalesce(text, '') || chr(10), '' ORDER BY page_no) AS text
  FROM kept GROUP BY file_name)"""

ASSEMBLE_REPORT_TEXTS_SQL = f"WITH {_ASSEMBLED_CTE} SELECT file_name, source_file, pages, text FROM assembled"

PAGE_EXTRACTION_QUALITY_SQL = f"""WITH {_KEPT_PAGES_CTE},
per_doc AS (
  SELECT file_name, CAST(count(*) AS BIGINT) AS pages,
         CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) AS null_pages,
         CAST(count(*) FILTER (WHERE regexp_matches(text, '^{WHITE_SPACE_RE2}*$')) AS BIGINT) AS blank_pages,
         CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS chars
  FROM kept GROUP BY file_name),
all_rows AS (
  SELECT file_name, count(*) AS n, min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
  FROM report_pages GROUP BY file_name)
SELECT d.file_name, pages, null_pages, blank_pages, chars, CAST(n - pages AS BIGINT) AS duplicate_rows,
       first_extracted_at, last_extracted_at
FROM per_doc d JOIN all_rows a ON d.file_name = a.file_name"""

DISCLOSURE_COUNTS_FROM_PAGES_SQL = f"""WITH {_ASSEMBLED_CTE},
lowered AS (SELECT source_file AS path, file_name, text, {lower_sql('text')} AS low FROM assembled),
anchored AS (SELECT *, {_ANCHOR_SQL} AS anchor FROM lowered),
positioned AS (SELECT *, CAST(instr(low, anchor) - 1 AS BIGINT) AS p FROM anchored),
excerpted AS (SELECT path, file_name, {excerpt_sql()} AS text_excerpt FROM positioned)
SELECT {LISTING_EXCHANGE_SQL} AS listing_exchange, {_meta_sql(3, 3)} AS year, {_LABEL} AS label,
       {_REASON} AS reason, CAST(count(*) AS BIGINT) AS reports
FROM excerpted GROUP BY ALL"""

DISCLOSURE_RATE_BY_SECTOR_SQL = f"""WITH {acquire.SECTOR_FILES_CTE}, {_ASSEMBLED_CTE},
lowered AS (SELECT source_file AS path, file_name, text, {lower_sql('text')} AS low FROM assembled),
anchored AS (SELECT *, {_ANCHOR_SQL} AS anchor FROM lowered),
positioned AS (SELECT *, CAST(instr(low, anchor) - 1 AS BIGINT) AS p FROM anchored),
excerpted AS (SELECT path, file_name, {excerpt_sql()} AS text_excerpt FROM positioned),
labelled AS (SELECT path AS source_file, {_meta_sql(3, 3)} AS year, {_LABEL} AS label FROM excerpted)
SELECT slug, year, count(*) AS reports, CAST(sum(label) AS BIGINT) AS disclosing, sum(label) / count(*) AS share
FROM sector_files JOIN labelled USING (source_file) GROUP BY ALL"""

COMPANY_DISCLOSURE_REGISTER_SQL = f"""WITH {acquire.COMPANY_FILES_CTE}, {_ASSEMBLED_CTE},
lowered AS (SELECT source_file AS path, file_name, text, {lower_sql('text')} AS low FROM assembled),
anchored AS (SELECT *, {_ANCHOR_SQL} AS anchor FROM lowered),
positioned AS (SELECT *, CAST(instr(low, anchor) - 1 AS BIGINT) AS p FROM anchored),
excerpted AS (SELECT path, file_name, {excerpt_sql()} AS text_excerpt FROM positioned),
labelled AS (SELECT path AS source_file, {_LABEL} AS label FROM excerpted)
SELECT company_url, year,
       CASE WHEN max(label) = 1 THEN 'discloses' WHEN count(label) > 0 THEN 'not_disclosing'
            WHEN count(source_file) > 0 THEN 'unread' ELSE 'no_report' END AS status,
       count(source_file) AS reports, count(label) AS read_reports
FROM wanted LEFT JOIN company_files USING (company_url, year) LEFT JOIN labelled USING (source_file) GROUP BY ALL"""

LABEL_REPORT_FILES_BY_LAYOUT_SQL = f"""WITH {_LABELLED_CTE}
SELECT path, CASE WHEN regexp_matches(original_filename || '.txt', '{_P1}') THEN exchange ELSE company_name END AS company_name,
       CASE WHEN regexp_matches(original_filename || '.txt', '{_P1}') THEN company_name ELSE exchange END AS exchange,
       year, text_excerpt, label, reason, original_filename FROM labelled"""

# The passage that opens at each occurrence of the first anchor keyword.
_PASSAGE_LABEL = rule_sql("passage")[0]
FIND_MISSED_DISCLOSURES_SQL = f"""WITH {_ASSEMBLED_CTE},
lowered AS (SELECT source_file, text, {lower_sql('text')} AS low FROM assembled),
anchored AS (SELECT *, {_ANCHOR_SQL} AS anchor FROM lowered),
positioned AS (SELECT *, CAST(instr(low, anchor) - 1 AS BIGINT) AS p FROM anchored),
own AS (SELECT source_file, {_LABEL} AS excerpt_label FROM (SELECT source_file, {excerpt_sql()} AS text_excerpt FROM positioned)),
parts AS (SELECT source_file, text, low, string_split(low, 'scope') AS part FROM lowered),
places AS (
  SELECT source_file, text, low, unnest(range(1, len(part))) AS i, part FROM parts),
opened AS (
  SELECT source_file, text, low, i,
         CAST(list_sum([length(x) for x in part[1:i]]) + 5 * (i - 1) AS BIGINT) AS p FROM places),
cut AS (SELECT source_file, i, {excerpt_sql()} AS passage FROM opened),
judged AS (SELECT source_file, i, passage, {_PASSAGE_LABEL} AS label FROM cut)
SELECT source_file, excerpt_label, count(i) AS passages, count(*) FILTER (label = 1) AS disclosing,
       excerpt_label = 0 AND count(*) FILTER (label = 1) > 0 AS missed, arg_min(passage, i) FILTER (label = 1) AS evidence
FROM own LEFT JOIN judged USING (source_file) GROUP BY source_file, excerpt_label"""
