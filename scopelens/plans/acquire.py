"""Acquisition jobs: the directory crawl, report downloads and extraction
bookkeeping, over the stored ``sectors``, ``crawl_pages``, ``pdf_fetches``
and ``report_pages`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopelens.functions import links
from scopelens.operators import crawl, downloads
from scopelens.sources.tables import read_table

CRAWL_COLUMNS = ("page_id", "url", "fetched_at", "status", "html")
FETCH_COLUMNS = ("fetch_id", "url", "requested_at", "status", "content", "error")


def _sectors(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sectors", ("slug", "directory_pages"))


def _crawl(spark: SparkSession, tables: str, columns=CRAWL_COLUMNS) -> DataFrame:
    return read_table(spark, tables, "crawl_pages", columns)


def _fetches(spark: SparkSession, tables: str, columns=FETCH_COLUMNS) -> DataFrame:
    return read_table(spark, tables, "pdf_fetches", columns)


def seed_directory_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Seed URLs of the crawl: every sector crossed with its listing pages."""
    return crawl.seed_urls(_sectors(spark, tables))


def classify_page_links(spark: SparkSession, tables: str) -> DataFrame:
    """Every <a href> on every stored page, resolved and classified."""
    return crawl.page_links(_crawl(spark, tables, ("page_id", "url", "html")), keep=("page_id", "url"))


def discover_report_links(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct annual-report URLs reached seed page -> company page -> report."""
    return crawl.discover_report_links(_sectors(spark, tables), _crawl(spark, tables, ("url", "status", "html")))


def crawl_reachability(spark: SparkSession, tables: str) -> DataFrame:
    """Every URL reachable from the seeds through stored pages, with its hop count."""
    return crawl.crawl_reachability(_sectors(spark, tables), _crawl(spark, tables, ("url", "status", "html")))


def link_yield_by_sector(spark: SparkSession, tables: str) -> DataFrame:
    """Listing pages found, companies and report links per directory sector."""
    return crawl.link_yield_by_sector(_sectors(spark, tables), _crawl(spark, tables, ("url", "status", "html")))


def missing_report_years(spark: SparkSession, tables: str) -> DataFrame:
    """Years 2020..2025 each fetched company page offers no report link for."""
    return crawl.missing_report_years(_crawl(spark, tables, ("url", "status", "html")))


def latest_crawl_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Latest good copy of each crawled URL."""
    return crawl.latest_snapshot(_crawl(spark, tables))


def report_file_names(spark: SparkSession, tables: str) -> DataFrame:
    """Stored file name of every distinct fetched report URL."""
    return downloads.report_file_names(_fetches(spark, tables, ("url",)))


def download_report_files(spark: SparkSession, tables: str) -> DataFrame:
    """One stored document per file name from the successful downloads."""
    return downloads.stored_documents(_fetches(spark, tables))


def failed_download_retry_list(spark: SparkSession, tables: str) -> DataFrame:
    """Report URLs never downloaded successfully, with their last outcome."""
    return downloads.failed_download_retry_list(_fetches(spark, tables))


def fetch_outcomes_by_status(spark: SparkSession, tables: str) -> DataFrame:
    """Download attempts and distinct URLs per host and outcome."""
    return downloads.fetch_outcomes_by_status(_fetches(spark, tables, ("url", "status", "content")))


def undownloaded_report_links(spark: SparkSession, tables: str) -> DataFrame:
    """Discovered report links that have no download attempt yet."""
    return downloads.undownloaded_links(discover_report_links(spark, tables), _fetches(spark, tables, ("url",)))


def unextracted_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Stored documents with no extracted page row."""
    pages = read_table(spark, tables, "report_pages", ("file_name",))
    return downloads.unextracted_documents(_fetches(spark, tables), pages)


def incremental_download_merge(spark: SparkSession, tables: str, batches: int = 4) -> DataFrame:
    """The documents table built by merging the download attempts batch by
    batch (batches split by a hash of fetch_id), each merge written to the
    shared work folder and read back, as a resumable loader would."""
    from scopelens.operators.incremental import merge_in_batches

    return merge_in_batches(spark, _fetches(spark, tables), batches)


def acquisition_run_handover(spark: SparkSession, tables: str) -> DataFrame:
    """State of every discovered report link after the runs so far."""
    return downloads.handover(discover_report_links(spark, tables), _fetches(spark, tables, ("url", "status", "content")),
                              read_table(spark, tables, "report_pages", ("file_name",)))


def sector_report_files(spark: SparkSession, tables: str) -> DataFrame:
    """(slug, source_file): the stored files that the report links of each sector name."""
    routes = crawl.discover_with_sources(_sectors(spark, tables), _crawl(spark, tables, ("url", "status", "html")))
    return routes.select("slug", links.report_file_name(F.col("url")).alias("source_file")).distinct()


def company_report_files(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Every company page with each report year, and the stored files that its links name for the year."""
    wanted, linked = crawl.company_report_years(_crawl(spark, tables, ("url", "status", "html")))
    return wanted, linked.select("company_url", "year", links.report_file_name(F.col("url")).alias("source_file"))


# --- reference SQL (DuckDB, tables registered as views under their names) ---
# The stored pages write every anchor as <a ... href="...">, so a regular
# expression over the HTML gives the same hrefs as an HTML parser there.

_BASE = "https://www.filingatlas.example"
_SEEDS_CTE = f"""seeds AS (
  SELECT '{_BASE}/company-directory/sector/' || slug || '?page=' || CAST(n AS VARCHAR) AS url,
         slug, CAST(n AS INTEGER) AS page_no
  FROM (SELECT slug, unnest(range(1, directory_pages + 1)) AS n FROM sectors))"""
_LINKS_CTE = f"""raw_links AS (
  SELECT page_id, url, status,
         unnest(regexp_extract_all(html, '<a\\s[^>]*?href="([^"]*)"', 1)) AS raw_href
  FROM crawl_pages WHERE html IS NOT NULL),
links AS (
  SELECT page_id, url, status, href,
         CASE WHEN starts_with(href, '/') THEN '{_BASE}' || href ELSE href END AS resolved_url
  FROM (SELECT *, replace(raw_href, '&amp;', '&') AS href FROM raw_links)),
classified AS (
  SELECT *, contains(href, '/Company/') AS is_company,
         (ends_with(lower(resolved_url), '.pdf') OR contains(lower(resolved_url), 'annual-report'))
           AND regexp_matches(resolved_url, '202[0-5]') AS is_report
  FROM links)"""
_DISCOVER_CTE = f"""{_SEEDS_CTE},
{_LINKS_CTE},
hop1 AS (
  SELECT DISTINCT s.slug, '{_BASE}' || c.href AS company_url
  FROM classified c JOIN seeds s ON c.url = s.url
  WHERE c.status = 200 AND c.is_company),
reports AS (
  SELECT DISTINCT c.url AS company_url, c.resolved_url AS report_url
  FROM classified c WHERE c.is_report AND c.url IN (SELECT company_url FROM hop1))"""

SEED_DIRECTORY_URLS_SQL = f"WITH {_SEEDS_CTE} SELECT url, slug, page_no FROM seeds"

CLASSIFY_PAGE_LINKS_SQL = f"""WITH {_LINKS_CTE}
SELECT page_id, url, href, resolved_url, is_company, is_report FROM classified"""

DISCOVER_REPORT_LINKS_SQL = f"WITH {_DISCOVER_CTE} SELECT DISTINCT report_url AS url FROM reports"

LINK_YIELD_BY_SECTOR_SQL = f"""WITH {_DISCOVER_CTE},
found AS (
  SELECT s.slug, count(DISTINCT s.url) AS n FROM seeds s
  WHERE s.url IN (SELECT url FROM crawl_pages WHERE status = 200 AND html IS NOT NULL) GROUP BY s.slug)
SELECT x.slug,
  CAST(coalesce((SELECT n FROM found f WHERE f.slug = x.slug), 0) AS BIGINT) AS seed_pages_found,
  CAST((SELECT count(DISTINCT company_url) FROM hop1 h WHERE h.slug = x.slug) AS BIGINT) AS company_urls,
  CAST((SELECT count(DISTINCT r.report_url) FROM hop1 h JOIN reports r ON h.company_url = r.company_url
        WHERE h.slug = x.slug) AS BIGINT) AS report_links
FROM sectors x"""

MISSING_REPORT_YEARS_SQL = f"""WITH {_LINKS_CTE},
companies AS (
  SELECT DISTINCT url FROM crawl_pages
  WHERE contains(url, '/Company/') AND status = 200 AND html IS NOT NULL),
covered AS (
  SELECT DISTINCT c.url, y AS year
  FROM classified c, (SELECT unnest(range(2020, 2026)) AS y) ys
  WHERE c.status = 200 AND c.is_report AND contains(c.resolved_url, CAST(y AS VARCHAR))
    AND c.url IN (SELECT url FROM companies))
SELECT c.url AS company_url, CAST(y AS INTEGER) AS year
FROM companies c, (SELECT unnest(range(2020, 2026)) AS y) ys
WHERE NOT EXISTS (SELECT 1 FROM covered v WHERE v.url = c.url AND v.year = ys.y)"""

CRAWL_REACHABILITY_SQL = f"""WITH RECURSIVE {_SEEDS_CTE},
{_LINKS_CTE},
expandable AS (SELECT DISTINCT url FROM crawl_pages WHERE status = 200 AND html IS NOT NULL),
edges AS (SELECT DISTINCT url AS src, resolved_url AS dst FROM links WHERE status = 200),
walk(url, hops) AS (
  SELECT url, 0 FROM seeds
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.url
  WHERE w.hops < (SELECT count(*) FROM expandable))
SELECT url, CAST(min(hops) AS INTEGER) AS hops, url IN (SELECT url FROM expandable) AS fetched
FROM walk GROUP BY url"""

LATEST_CRAWL_SNAPSHOT_SQL = """SELECT url, page_id, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM crawl_pages WHERE status = 200 AND html IS NOT NULL) WHERE rn = 1"""

_FILE_NAME_EXPR = ("CASE WHEN ends_with(url, '.pdf') THEN regexp_extract(url, '[^/]*$') "
                   "ELSE 'report_' || md5(url) || '.pdf' END")

REPORT_FILE_NAMES_SQL = f"SELECT url, {_FILE_NAME_EXPR} AS file_name FROM (SELECT DISTINCT url FROM pdf_fetches)"

_DOCUMENTS_CTE = f"""documents AS (
  SELECT file_name, url, fetch_id, content, CAST(octet_length(content) AS BIGINT) AS size FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY requested_at DESC, url DESC, fetch_id DESC) AS rn
    FROM (SELECT *, {_FILE_NAME_EXPR} AS file_name FROM pdf_fetches
          WHERE status = 200 AND content IS NOT NULL)) WHERE rn = 1)"""

DOWNLOAD_REPORT_FILES_SQL = f"WITH {_DOCUMENTS_CTE} SELECT * FROM documents"

INCREMENTAL_DOWNLOAD_MERGE_SQL = DOWNLOAD_REPORT_FILES_SQL

FAILED_DOWNLOAD_RETRY_LIST_SQL = """SELECT url, attempts, last_status, last_error, last_requested_at FROM (
  SELECT url, CAST(count(*) OVER (PARTITION BY url) AS BIGINT) AS attempts,
         bool_or(status = 200 AND content IS NOT NULL) OVER (PARTITION BY url) AS any_ok,
         status AS last_status, error AS last_error, requested_at AS last_requested_at,
         row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, fetch_id DESC) AS rn
  FROM pdf_fetches) WHERE rn = 1 AND NOT coalesce(any_ok, false)"""

FETCH_OUTCOMES_BY_STATUS_SQL = r"""SELECT host, outcome, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls
FROM (SELECT url,
        lower(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)', 1), '')) AS host,
        CASE WHEN status IS NULL THEN 'no_response'
             WHEN status = 200 AND starts_with(hex(content), '255044462D') THEN 'ok'
             WHEN status = 200 THEN 'not_pdf' ELSE 'http_error' END AS outcome
      FROM pdf_fetches)
GROUP BY host, outcome"""

UNDOWNLOADED_REPORT_LINKS_SQL = f"""WITH {_DISCOVER_CTE}
SELECT DISTINCT report_url AS url FROM reports WHERE report_url NOT IN (SELECT url FROM pdf_fetches)"""

UNEXTRACTED_DOCUMENTS_SQL = f"""WITH {_DOCUMENTS_CTE}
SELECT file_name, url, size FROM documents
WHERE file_name NOT IN (SELECT file_name FROM report_pages)"""

ACQUISITION_RUN_HANDOVER_SQL = f"""WITH {_DISCOVER_CTE},
tried AS (SELECT url, count(*) AS tries, count(*) FILTER (status = 200 AND content IS NOT NULL) AS good
          FROM pdf_fetches GROUP BY url),
found AS (SELECT url, {_FILE_NAME_EXPR} AS file_name FROM (SELECT DISTINCT report_url AS url FROM reports))
SELECT url, file_name,
       CASE WHEN file_name IN (SELECT file_name FROM report_pages) THEN 'extracted' WHEN good > 0 THEN 'downloaded'
            WHEN tries > 0 THEN 'failed' ELSE 'pending' END AS state, CAST(coalesce(tries, 0) AS BIGINT) AS attempts
FROM found LEFT JOIN tried USING (url)"""

SECTOR_FILES_CTE = f"""{_DISCOVER_CTE},
sector_files AS (
  SELECT DISTINCT slug, {_FILE_NAME_EXPR} AS source_file
  FROM (SELECT slug, report_url AS url FROM hop1 JOIN reports USING (company_url)))"""

COMPANY_FILES_CTE = f"""{_LINKS_CTE},
wanted AS (
  SELECT DISTINCT url AS company_url, CAST(y AS INTEGER) AS year
  FROM crawl_pages, (SELECT unnest(range(2020, 2026)) AS y)
  WHERE contains(url, '/Company/') AND status = 200 AND html IS NOT NULL),
company_files AS (
  SELECT DISTINCT company_url, year, {_FILE_NAME_EXPR} AS source_file
  FROM (SELECT w.company_url, w.year, c.resolved_url AS url FROM wanted w JOIN classified c
        ON c.url = w.company_url AND c.status = 200 AND c.is_report AND contains(c.resolved_url, CAST(w.year AS VARCHAR))))"""
