"""Jobs over a stored crawl: seed URLs, page links, the directory -> company ->
report walk, reachability, per-sector yield and the current snapshot.

The crawl table is the large input (HTML per fetch). Each hop filters it with
a left-semi join against a distinct frontier of URLs, so only the pages a hop
needs are parsed; Spark (with adaptive execution) broadcasts the frontier when
its measured size is small and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopelens import config
from scopelens.functions import links as L


def seed_urls(sectors: DataFrame, base: str = config.SITE_BASE) -> DataFrame:
    """(url, slug, page_no): every sector crossed with its listing pages 1..n."""
    prefix = f"{base}/company-directory/sector/"
    pages = sectors.where(F.col("directory_pages") >= 1).select(
        "slug", F.explode(F.sequence(F.lit(1), F.col("directory_pages"))).alias("page_no"))
    return pages.select(
        F.concat(F.lit(prefix), F.col("slug"), F.lit("?page="), F.col("page_no").cast("string")).alias("url"),
        "slug", F.col("page_no").cast("int").alias("page_no"))


def ok_pages(crawl: DataFrame) -> DataFrame:
    """Fetches that returned a page: status 200 and non-null HTML."""
    return crawl.where((F.col("status") == 200) & F.col("html").isNotNull())


def page_links(pages: DataFrame, base: str = config.SITE_BASE, keep: Iterable[str] = ("page_id", "url")) -> DataFrame:
    """One row per <a href> on each page with non-null HTML: the page's ``keep``
    columns, the decoded href, its resolved URL and the two link tests.

    Hrefs are decoded inside the array before it is exploded, so the
    decoding runs once per link and later filters test a plain column."""
    hrefs = F.transform(L.extract_hrefs(F.col("html")), L.decode_entities)
    exploded = pages.where(F.col("html").isNotNull()).select(*keep, F.explode(hrefs).alias("href"))
    resolved = L.resolve_link(F.col("href"), base)
    return exploded.select(
        *keep, "href", resolved.alias("resolved_url"),
        L.is_company_link(F.col("href")).alias("is_company"),
        L.is_report_link(resolved).alias("is_report"))


def _pages_of(crawl: DataFrame, urls: DataFrame) -> DataFrame:
    return crawl.join(urls.select("url").distinct(), "url", "left_semi")


def company_urls_from(seed_pages: DataFrame, base: str = config.SITE_BASE, keep: Iterable[str] = ("url",)) -> DataFrame:
    """Hop 1: company links on directory pages, always prefixed with the base
    (an absolute href therefore names a URL the crawl never has)."""
    lk = page_links(seed_pages, base, keep=tuple(keep))
    return lk.where("is_company").select(*keep, F.concat(F.lit(base), F.col("href")).alias("company_url"))


def discover_with_sources(sectors: DataFrame, crawl: DataFrame, base: str = config.SITE_BASE) -> DataFrame:
    """(slug, seed_url, company_url, url) for every route seed -> company -> report."""
    seeds = seed_urls(sectors, base)
    seed_pages = _pages_of(ok_pages(crawl).select("url", "html"), seeds)
    hop1 = company_urls_from(seed_pages, base, keep=("url",)).withColumnRenamed("url", "seed_url").distinct()
    companies = hop1.select(F.col("company_url").alias("url")).distinct()
    company_pages = _pages_of(crawl.where(F.col("html").isNotNull()).select("url", "html"), companies)
    reports = (page_links(company_pages, base, keep=("url",)).where("is_report")
               .select(F.col("url").alias("company_url"), F.col("resolved_url").alias("url")).distinct())
    seed_slug = seeds.select(F.col("url").alias("seed_url"), "slug")
    return seed_slug.join(hop1, "seed_url").join(reports, "company_url")


def discover_report_links(sectors: DataFrame, crawl: DataFrame, base: str = config.SITE_BASE) -> DataFrame:
    """Distinct report URLs reachable seed page -> company page -> report link."""
    seeds = seed_urls(sectors, base)
    seed_pages = _pages_of(ok_pages(crawl).select("url", "html"), seeds)
    companies = company_urls_from(seed_pages, base).select(F.col("company_url").alias("url")).distinct()
    company_pages = _pages_of(crawl.where(F.col("html").isNotNull()).select("url", "html"), companies)
    return (page_links(company_pages, base, keep=("url",)).where("is_report")
            .select(F.col("resolved_url").alias("url")).distinct())


def link_yield_by_sector(sectors: DataFrame, crawl: DataFrame, base: str = config.SITE_BASE) -> DataFrame:
    """Per sector: seed pages found, distinct company URLs, distinct report links."""
    seeds = seed_urls(sectors, base)
    found = seeds.join(ok_pages(crawl).select("url").distinct(), "url", "left_semi")
    seed_pages = _pages_of(ok_pages(crawl).select("url", "html"), seeds)
    hop1 = (company_urls_from(seed_pages, base, keep=("url",))
            .join(seeds.select("url", "slug"), "url").select("slug", "company_url").distinct())
    companies = hop1.select(F.col("company_url").alias("url")).distinct()
    company_pages = _pages_of(crawl.where(F.col("html").isNotNull()).select("url", "html"), companies)
    reports = (page_links(company_pages, base, keep=("url",)).where("is_report")
               .select(F.col("url").alias("company_url"), F.col("resolved_url").alias("report_url")).distinct())
    per_slug_reports = hop1.join(reports, "company_url").groupBy("slug").agg(
        F.countDistinct("report_url").alias("report_links"))
    per_slug_found = found.groupBy("slug").agg(F.countDistinct("url").alias("seed_pages_found"))
    per_slug_companies = hop1.groupBy("slug").agg(F.countDistinct("company_url").alias("company_urls"))
    out = (sectors.select("slug").distinct()
           .join(per_slug_found, "slug", "left").join(per_slug_companies, "slug", "left")
           .join(per_slug_reports, "slug", "left"))
    return out.select("slug", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in ("seed_pages_found", "company_urls", "report_links")])


def company_report_years(crawl: DataFrame, base: str = config.SITE_BASE,
                         years: Iterable[int] = config.REPORT_YEARS) -> tuple[DataFrame, DataFrame]:
    """(company_url, year) for every fetched company page and year, and
    (company_url, year, url) for the report links that name the year."""
    years = F.array(*[F.lit(y).cast("int") for y in years])
    pages = ok_pages(crawl).where(F.col("url").contains(config.COMPANY_MARKER)).select("url", "html")
    wanted = pages.select(F.col("url").alias("company_url")).distinct().select("company_url", F.explode(years).alias("year"))
    named = F.explode(F.filter(years, lambda y: F.col("resolved_url").contains(y.cast("string")))).alias("year")
    linked = page_links(pages, base, keep=("url",)).where("is_report").select(
        F.col("url").alias("company_url"), named, F.col("resolved_url").alias("url")).distinct()
    return wanted, linked


def missing_report_years(crawl: DataFrame, base: str = config.SITE_BASE,
                         years: Iterable[int] = config.REPORT_YEARS) -> DataFrame:
    """(company_url, year) for each fetched company page and each year it has
    no report link for."""
    wanted, linked = company_report_years(crawl, base, years)
    return wanted.join(linked, ["company_url", "year"], "left_anti")


def latest_snapshot(crawl: DataFrame) -> DataFrame:
    """Latest good copy per URL: status 200 with HTML, newest fetched_at, then
    greatest page_id. The selection is associative, so merging batches in any
    order, or the same batch twice, gives the same table."""
    good = ok_pages(crawl)
    key = F.struct("fetched_at", "page_id")
    best = good.groupBy("url").agg(F.max_by(F.struct("page_id", "fetched_at", "html"), key).alias("b"))
    return best.select("url", "b.page_id", "b.fetched_at", "b.html")


def merge_snapshot(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of fetches into a snapshot table keyed by url."""
    cols = ["url", "page_id", "fetched_at", "html"]
    current = snapshot.select(*cols).withColumn("status", F.lit(200))
    return latest_snapshot(current.unionByName(batch.select(*cols, "status")))


def link_edges(crawl: DataFrame, base: str = config.SITE_BASE) -> DataFrame:
    """(src, dst) out-links of expandable pages (status 200, non-null HTML)."""
    return (page_links(ok_pages(crawl).select("url", "html"), base, keep=("url",))
            .select(F.col("url").alias("src"), F.col("resolved_url").alias("dst")).distinct())


def crawl_reachability(sectors: DataFrame, crawl: DataFrame, base: str = config.SITE_BASE,
                       max_hops: int | None = None) -> DataFrame:
    """Breadth-first walk from the seeds over stored pages; (url, hops, fetched).

    Each round joins the frontier to the edge table and keeps URLs not yet
    reached; the loop ends when a round adds nothing. The edge table and each
    round's result are checkpointed to the shared checkpoint folder so the
    lineage stays short and a lost executor recomputes one round at most.
    """
    edges = link_edges(crawl, base).checkpoint()
    expandable = ok_pages(crawl).select("url").distinct().checkpoint()
    reached = seed_urls(sectors, base).select("url").distinct().withColumn("hops", F.lit(0)).checkpoint()
    frontier = reached
    hop = 0
    while max_hops is None or hop < max_hops:
        nxt = (edges.join(frontier.select(F.col("url").alias("src")), "src", "left_semi")
               .select(F.col("dst").alias("url")).distinct()
               .join(reached.select("url"), "url", "left_anti")
               .withColumn("hops", F.lit(hop + 1))).checkpoint()
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
        hop += 1
    flag = expandable.withColumn("fetched", F.lit(True))
    return (reached.join(flag, "url", "left")
            .select("url", F.col("hops").cast("int"), F.coalesce("fetched", F.lit(False)).alias("fetched")))
