"""Jobs with an exact answer return the rows of their expected-result SQL, on the small data set
and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from fieldwork.plans import churn, export, proximity, purchases, text, visits
from tests.oracle import compare, duck

CASES = [
    (proximity.radius_pairs, proximity.RADIUS_PAIRS_SQL),
    (proximity.activated_neighbor_lists, proximity.NEIGHBOR_LISTS_SQL),
    (proximity.near_activated_ids, proximity.NEAR_ACTIVATED_IDS_SQL),
    (proximity.filter_handshake_yes, proximity.FILTER_HANDSHAKE_YES_SQL),
    (proximity.handshake_contact_counts, proximity.HANDSHAKE_CONTACT_COUNTS_SQL),
    (proximity.handshake_flag_from_activations, proximity.HANDSHAKE_FLAG_SQL),
    (proximity.activated_new_contacts, proximity.ACTIVATED_NEW_CONTACTS_SQL),
    (proximity.second_degree_contacts, proximity.SECOND_DEGREE_CONTACTS_SQL),
    (proximity.approx_near_activated_count, proximity.APPROX_NEAR_ACTIVATED_COUNT_SQL),
    (proximity.activation_history_per_person, proximity.ACTIVATION_HISTORY_SQL),
    (proximity.persons_validate_quarantine, proximity.PERSONS_VALIDATE_SQL),
    (proximity.person_exposure_counts, proximity.PERSON_EXPOSURE_COUNTS_SQL),
    (proximity.activation_contacts_by_day, proximity.ACTIVATION_CONTACTS_BY_DAY_SQL),
    (proximity.exposure_notifications, proximity.EXPOSURE_NOTIFICATIONS_SQL),
    (proximity.crowded_places, proximity.CROWDED_PLACES_SQL),
    (proximity.transmission_chains, proximity.TRANSMISSION_CHAINS_SQL),
    (purchases.t1_purchases_by_customer, purchases.T1_PURCHASES_BY_CUSTOMER_SQL),
    (purchases.t1_purchases_by_amount, purchases.T1_PURCHASES_BY_AMOUNT_SQL),
    (purchases.t2_amount_stats_exact, purchases.T2_AMOUNT_STATS_EXACT_SQL),
    (purchases.t3_young_customer_totals, purchases.YOUNG_CUSTOMER_TOTALS_SQL),
    (purchases.t3_young_customer_totals_stated, purchases.YOUNG_CUSTOMER_TOTALS_STATED_SQL),
    (purchases.t4_dominance_pairs, purchases.DOMINANCE_PAIRS_SQL),
    (purchases.t4_dominance_pairs_stated, purchases.DOMINANCE_PAIRS_STATED_SQL),
    (purchases.dominance_counts, purchases.DOMINANCE_COUNTS_SQL),
    (purchases.customer_skyline, purchases.CUSTOMER_SKYLINE_SQL),
    (purchases.customer_purchases_join, purchases.CUSTOMER_PURCHASES_JOIN_SQL),
    (purchases.purchases_dedupe, purchases.PURCHASES_DEDUPE_SQL),
    (purchases.purchases_validate_quarantine, purchases.PURCHASES_VALIDATE_SQL),
    (purchases.customer_spend_summary, purchases.CUSTOMER_SPEND_SUMMARY_SQL),
    (purchases.country_amount_stats, purchases.COUNTRY_AMOUNT_STATS_SQL),
    (purchases.top_spenders, purchases.TOP_SPENDERS_SQL),
    (purchases.description_frequencies, purchases.DESCRIPTION_FREQUENCIES_SQL),
    (purchases.csv_round_trip, purchases.CSV_ROUND_TRIP_SQL),
    (churn.ecommerce_cast_numeric, churn.ECOMMERCE_CAST_NUMERIC_SQL),
    (churn.ecommerce_fill_missing, churn.ECOMMERCE_FILL_MISSING_SQL),
    (churn.ecommerce_conform, churn.ECOMMERCE_CONFORM_SQL),
    (churn.ecommerce_dedupe, churn.ECOMMERCE_DEDUPE_SQL),
    (churn.ecommerce_validate_quarantine, churn.ECOMMERCE_VALIDATE_SQL),
    (churn.churn_rate_by_segment, churn.CHURN_RATE_BY_SEGMENT_SQL),
    (churn.category_string_index, churn.CATEGORY_STRING_INDEX_SQL),
    (churn.one_hot_categoricals, churn.ONE_HOT_CATEGORICALS_SQL),
    (churn.encode_categoricals, churn.ENCODE_CATEGORICALS_SQL),
    (churn.assemble_numeric_features, churn.ASSEMBLE_NUMERIC_FEATURES_SQL),
    (churn.assemble_mixed_features, churn.ASSEMBLE_MIXED_FEATURES_SQL),
    (churn.age_score_threshold_curve, churn.AGE_SCORE_THRESHOLD_CURVE_SQL),
    (churn.age_score_curve_areas, churn.AGE_SCORE_CURVE_AREAS_SQL),
    (churn.age_rule_weighted_metrics, churn.AGE_RULE_WEIGHTED_METRICS_SQL),
    (churn.churn_by_age_band, churn.CHURN_BY_AGE_BAND_SQL),
    (visits.purchases_sessionize, visits.PURCHASES_SESSIONIZE_SQL),
    (visits.customer_rfm_scores, visits.CUSTOMER_RFM_SCORES_SQL),
    (visits.basket_association_rules, visits.BASKET_ASSOCIATION_RULES_SQL),
    (text.file_keywords, text.FILE_KEYWORDS_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    (text.top_words_approx, text.TOP_WORDS_SQL),
    (export.label_index_first_seen, export.LABEL_INDEX_FIRST_SEEN_SQL),
    (export.libsvm_export, export.LIBSVM_EXPORT_SQL),
    (export.libsvm_export_unlabeled, export.LIBSVM_EXPORT_UNLABELED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    got, want = compare(job(spark, data_dir), sql, duck(data_dir))
    assert len(got) == len(want)
    assert got == want
