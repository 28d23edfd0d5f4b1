"""Each job against its reference SQL, on the small tables and on the odd
tables (nulls, repeated rows and repeated keys)."""

import os

import pytest

from scopelens.plans import acquire, excerpts, reports
from tests.reference_compare import assert_same

CASES = {
    "seed_directory_urls": (acquire.seed_directory_urls, acquire.SEED_DIRECTORY_URLS_SQL),
    "classify_page_links": (acquire.classify_page_links, acquire.CLASSIFY_PAGE_LINKS_SQL),
    "discover_report_links": (acquire.discover_report_links, acquire.DISCOVER_REPORT_LINKS_SQL),
    "link_yield_by_sector": (acquire.link_yield_by_sector, acquire.LINK_YIELD_BY_SECTOR_SQL),
    "missing_report_years": (acquire.missing_report_years, acquire.MISSING_REPORT_YEARS_SQL),
    "crawl_reachability": (acquire.crawl_reachability, acquire.CRAWL_REACHABILITY_SQL),
    "latest_crawl_snapshot": (acquire.latest_crawl_snapshot, acquire.LATEST_CRAWL_SNAPSHOT_SQL),
    "report_file_names": (acquire.report_file_names, acquire.REPORT_FILE_NAMES_SQL),
    "download_report_files": (acquire.download_report_files, acquire.DOWNLOAD_REPORT_FILES_SQL),
    "incremental_download_merge": (acquire.incremental_download_merge, acquire.INCREMENTAL_DOWNLOAD_MERGE_SQL),
    "failed_download_retry_list": (acquire.failed_download_retry_list, acquire.FAILED_DOWNLOAD_RETRY_LIST_SQL),
    "fetch_outcomes_by_status": (acquire.fetch_outcomes_by_status, acquire.FETCH_OUTCOMES_BY_STATUS_SQL),
    "undownloaded_report_links": (acquire.undownloaded_report_links, acquire.UNDOWNLOADED_REPORT_LINKS_SQL),
    "unextracted_documents": (acquire.unextracted_documents, acquire.UNEXTRACTED_DOCUMENTS_SQL),
    "acquisition_run_handover": (acquire.acquisition_run_handover, acquire.ACQUISITION_RUN_HANDOVER_SQL),
    "disclosure_rate_by_sector": (reports.disclosure_rate_by_sector, reports.DISCLOSURE_RATE_BY_SECTOR_SQL),
    "read_text_files": (reports.read_text_files, reports.READ_TEXT_FILES_SQL),
    "check_minimum_files": (reports.check_minimum_files, reports.CHECK_MINIMUM_FILES_SQL),
    "parse_report_metadata": (reports.parse_report_metadata, reports.PARSE_REPORT_METADATA_SQL),
    "find_excerpt_anchor": (reports.find_excerpt_anchor, reports.FIND_EXCERPT_ANCHOR_SQL),
    "extract_excerpts": (reports.extract_excerpts, reports.EXTRACT_EXCERPTS_SQL),
    "label_report_files": (reports.label_report_files, reports.LABEL_REPORT_FILES_SQL),
    "disclosure_counts_by_exchange_year": (reports.disclosure_counts_by_exchange_year,
                                           reports.DISCLOSURE_COUNTS_BY_EXCHANGE_YEAR_SQL),
    "first_disclosure_year_by_company": (reports.first_disclosure_year_by_company,
                                         reports.FIRST_DISCLOSURE_YEAR_BY_COMPANY_SQL),
    "assemble_report_texts": (reports.assemble_report_texts, reports.ASSEMBLE_REPORT_TEXTS_SQL),
    "page_extraction_quality": (reports.page_extraction_quality, reports.PAGE_EXTRACTION_QUALITY_SQL),
    "disclosure_counts_from_pages": (reports.disclosure_counts_from_pages, reports.DISCLOSURE_COUNTS_FROM_PAGES_SQL),
    "company_disclosure_register": (reports.company_disclosure_register, reports.COMPANY_DISCLOSURE_REGISTER_SQL),
    "label_report_files_by_layout": (reports.label_report_files_by_layout, reports.LABEL_REPORT_FILES_BY_LAYOUT_SQL),
    "find_missed_disclosures": (reports.find_missed_disclosures, reports.FIND_MISSED_DISCLOSURES_SQL),
    "keyword_flags": (excerpts.keyword_flags, excerpts.KEYWORD_FLAGS_SQL),
    "rule_label_excerpts": (excerpts.rule_label_excerpts, excerpts.RULE_LABEL_EXCERPTS_SQL),
    "rule_vs_stored_labels": (excerpts.rule_vs_stored_labels, excerpts.RULE_VS_STORED_LABELS_SQL),
    "class_distribution": (excerpts.class_distribution, excerpts.CLASS_DISTRIBUTION_SQL),
    "duplicate_excerpt_groups": (excerpts.duplicate_excerpt_groups, excerpts.DUPLICATE_EXCERPT_GROUPS_SQL),
    "excerpt_length_profile": (excerpts.excerpt_length_profile, excerpts.EXCERPT_LENGTH_PROFILE_SQL),
    "keyword_hit_rates_by_year": (excerpts.keyword_hit_rates_by_year, excerpts.KEYWORD_HIT_RATES_BY_YEAR_SQL),
    "validate_training_input": (excerpts.validate_training_input, excerpts.VALIDATE_TRAINING_INPUT_SQL),
    "validation_rule_disagreements": (excerpts.validation_rule_disagreements,
                                      excerpts.VALIDATION_RULE_DISAGREEMENTS_SQL),
    "rule_baseline_confusion": (excerpts.rule_baseline_confusion, excerpts.RULE_BASELINE_CONFUSION_SQL),
    "rule_baseline_report": (excerpts.rule_baseline_report, excerpts.RULE_BASELINE_REPORT_SQL),
    "rule_baseline_macro_metrics": (excerpts.rule_baseline_macro_metrics, excerpts.RULE_BASELINE_MACRO_METRICS_SQL),
    "rule_baseline_summary": (excerpts.rule_baseline_summary, excerpts.RULE_BASELINE_SUMMARY_SQL),
    "class_weights": (excerpts.class_weights, excerpts.CLASS_WEIGHTS_SQL),
    "normalize_excerpts": (excerpts.normalize_excerpts, excerpts.NORMALIZE_EXCERPTS_SQL),
    "excerpt_terms": (excerpts.excerpt_terms, excerpts.EXCERPT_TERMS_SQL),
    "fit_tfidf_vocabulary": (excerpts.fit_tfidf_vocabulary, excerpts.FIT_TFIDF_VOCABULARY_SQL),
    "tfidf_vectors": (excerpts.tfidf_vectors, excerpts.TFIDF_VECTORS_SQL),
    "top_terms_by_label": (excerpts.top_terms_by_label, excerpts.TOP_TERMS_BY_LABEL_SQL),
    "train_validation_overlap": (excerpts.train_validation_overlap, excerpts.TRAIN_VALIDATION_OVERLAP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, tables_small, tables_odd, name, which):
    tables = tables_small if which == "small" else tables_odd
    if not os.path.isdir(tables):
        pytest.skip("table folder absent")
    job, sql = CASES[name]
    assert_same(job(spark, tables), tables, sql)
