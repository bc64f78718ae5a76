"""Every job with a reference statement returns exactly the rows of that statement (sf0.01 tables)."""

import pytest

from listing_analytics.plans import ingest, prices, training
from listing_analytics.streaming import jobs as streaming
from listing_analytics.plans import reference_sql as R
from tests.compare import assert_same, duck

CASES = [
    ("clean_listings", prices.run_clean_listings, R.CLEANED_LISTINGS),
    ("cleaning_rejects", prices.run_cleaning_rejects, R.CLEANING_REJECTS),
    ("classify_brand", prices.run_classify_brand, R.LISTING_BRANDS),
    ("classify_listing_models", prices.run_classify_listing_models, R.LABELLED_LISTINGS),
    ("model_price_bounds", prices.run_model_price_bounds, R.MODEL_PRICE_BOUNDS),
    ("trim_model_prices", prices.run_trim_model_prices, R.TRIMMED_MODEL_PRICES),
    ("trimmed_price_outliers", prices.run_trimmed_price_outliers, R.TRIMMED_PRICE_OUTLIERS),
    ("model_price_summary", prices.run_model_price_summary, R.MODEL_PRICE_SUMMARY),
    ("weekly_model_price_trend", prices.run_weekly_model_price_trend, R.WEEKLY_MODEL_PRICE_TREND),
    ("domain_model_price_gap", prices.run_domain_model_price_gap, R.DOMAIN_MODEL_PRICE_GAP),
    ("rule_coverage_report", prices.run_rule_coverage_report, R.RULE_COVERAGE_REPORT),
    ("sell_through_by_model", prices.run_sell_through_by_model, R.SELL_THROUGH_BY_MODEL),
    ("html_engagement_by_model", prices.run_html_engagement_by_model, R.HTML_ENGAGEMENT_BY_MODEL),
    ("listings_per_day", ingest.run_listings_per_day, R.LISTINGS_PER_DAY),
    ("cross_domain_code_collisions", ingest.run_cross_domain_code_collisions, R.CROSS_DOMAIN_CODE_COLLISIONS),
    ("dedup_listings", ingest.run_dedup_listings, R.DEDUP_LISTINGS),
    ("conform_json_source", ingest.run_conform_json_source, R.CONFORMED_JSON_SOURCE),
    ("conform_html_source", ingest.run_conform_html_source, R.CONFORMED_HTML_SOURCE),
    ("sync_sold_state", ingest.run_sync_sold_state, R.SOLD_STATE_SYNC),
    ("json_search_ids", ingest.run_json_search_ids, R.JSON_SEARCH_IDS),
    ("html_link_ids", ingest.run_html_link_ids, R.HTML_LINK_IDS),
    ("new_listing_codes", ingest.run_new_listing_codes, R.NEW_LISTING_CODES),
    ("json_sold_feed_ids", ingest.run_json_sold_feed_ids, R.SOLD_FEED_IDS),
    ("sold_transitions", ingest.run_sold_transitions, R.SOLD_TRANSITIONS),
    ("update_feed_sold_state", ingest.run_update_feed_sold_state, R.UPDATED_FEED_SOLD_STATE),
    ("upsert_canonical_listings", ingest.run_upsert_canonical_listings, R.UPSERTED_CANONICAL_LISTINGS),
    ("conform_feed_source", ingest.run_conform_feed_source, R.CONFORMED_FEED_LISTINGS),
    ("feed_price_revisions", ingest.run_feed_price_revisions, R.FEED_PRICE_REVISIONS),
    ("seller_listing_share", ingest.run_seller_listing_share, R.SELLER_LISTING_SHARE),
    ("html_price_unit_suspects", ingest.run_html_price_unit_suspects, R.HTML_PRICE_UNIT_SUSPECTS),
    ("json_listing_details", ingest.run_json_listing_details, R.JSON_LISTING_DETAILS),
    ("json_category_feed", ingest.run_json_category_feed, R.CATEGORY_FEED_ROWS),
    ("html_meta_description", ingest.run_html_meta_description, R.META_DESCRIPTIONS),
    ("attach_feed_descriptions", ingest.run_attach_feed_descriptions, R.FEED_ITEMS_WITH_DESCRIPTIONS),
    ("ingest_json_source", ingest.run_ingest_json_source, R.INGESTED_JSON_ROWS),
    ("ingest_feed_source", ingest.run_ingest_feed_source, R.INGESTED_FEED_ROWS),
    ("training_pairs", training.run_training_pairs, R.TRAINING_PAIRS),
    ("train_test_split", training.run_train_test_split, R.TRAIN_TEST_SPLIT),
    ("tokenize_corpus", training.run_tokenize_corpus, R.TOKENIZED_CORPUS),
    ("token_counts", training.run_token_counts, R.TRAIN_TOKEN_COUNTS),
    ("token_tag_counts", training.run_token_tag_counts, R.TOKEN_TAG_COUNTS),
    ("build_stopwords", training.run_build_stopwords, R.STOPWORDS),
    ("remove_stopwords", training.run_remove_stopwords, R.STOPWORDS_REMOVED),
    ("build_vocabulary", training.run_build_vocabulary, R.VOCABULARY),
    ("encode_pad_sequences", training.run_encode_pad_sequences, R.PADDED_SEQUENCES),
    ("build_training_set", training.run_build_training_set, R.PADDED_SEQUENCES),
    ("stream_clean_listings", streaming.run_stream_clean_listings, R.CLEANED_LISTINGS),
    ("process_pending_listings", streaming.run_process_pending_listings, R.LABELLED_LISTINGS),
    ("stream_json_listing_details", streaming.run_stream_json_listing_details, R.JSON_LISTING_DETAILS),
    ("ingest_unseen_stream", streaming.run_ingest_unseen_stream, R.NEW_LISTING_CODES),
    ("stream_feed_state_upsert", streaming.run_stream_feed_state_upsert, R.FEED_STATE),
    ("html_listing_details", ingest.run_html_listing_details, R.HTML_LISTING_DETAILS),
    ("ingest_html_source", ingest.run_ingest_html_source, R.INGESTED_HTML_ROWS),
    ("payload_quarantine", ingest.run_payload_quarantine, R.PAYLOAD_QUARANTINE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, sf001, name, job, sql):
    result = job(spark, sf001)
    assert_same(result, duck(sf001, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_on_odd_rows(spark, odd_dir, name, job, sql):
    """The small table copy with nulls, repeated rows and repeated keys."""
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))
