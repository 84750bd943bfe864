"""Reports with a fixed answer, paired with the library's DuckDB SQL for them."""

from __future__ import annotations

from cadenza import jobs
from cadenza.plans import anomalies, basket, catalog, club, customers, invoices, publish, quality, reports, royalties, timeseries, warehouse

#: name -> (job function, DuckDB SQL, whether row order is part of the result)
ORACLE_CASES = {
    "customer_timeline_faults": (jobs.customer_timeline_faults, warehouse.CUSTOMER_TIMELINE_FAULTS_SQL, False),
    "customers_by_period_revenue": (jobs.customers_by_period_revenue, reports.CUSTOMERS_BY_PERIOD_REVENUE_2009_2010_SQL, True),
    "revenue_anomalies": (jobs.revenue_anomalies, anomalies.REVENUE_ANOMALIES_SQL, False),
    "artist_royalty_statements": (jobs.artist_royalty_statements, royalties.ARTIST_ROYALTY_STATEMENTS_SQL, False),
    "club_member_survival": (jobs.club_member_survival, club.MEMBER_SURVIVAL_SQL, False),
    "sales_by_customer": (jobs.sales_by_customer, reports.SALES_BY_CUSTOMER_SQL, False),
    "sales_by_genre": (jobs.sales_by_genre, reports.SALES_BY_GENRE_SQL, False),
    "sales_by_artist": (jobs.sales_by_artist, reports.SALES_BY_ARTIST_SQL, False),
    "sales_by_customer_country": (jobs.sales_by_customer_country, reports.SALES_BY_CUSTOMER_COUNTRY_SQL, False),
    "sales_by_billing_country": (jobs.sales_by_billing_country, reports.SALES_BY_BILLING_COUNTRY_SQL, False),
    "customers_ranked": (jobs.customers_ranked, reports.CUSTOMERS_RANKED_SQL, True),
    "genres_ranked": (jobs.genres_ranked, reports.GENRES_RANKED_SQL, True),
    "artists_ranked": (jobs.artists_ranked, reports.ARTISTS_RANKED_SQL, True),
    "customer_countries_ranked": (jobs.customer_countries_ranked, reports.CUSTOMER_COUNTRIES_RANKED_SQL, True),
    "billing_countries_ranked": (jobs.billing_countries_ranked, reports.BILLING_COUNTRIES_RANKED_SQL, True),
    "genre_sales_in_year": (jobs.genre_sales_in_year, reports.GENRE_SALES_IN_2010_SQL, True),
    "artist_sales_in_year": (jobs.artist_sales_in_year, reports.ARTIST_SALES_IN_2010_SQL, True),
    "billing_country_sales_in_period": (
        jobs.billing_country_sales_in_period,
        reports.BILLING_COUNTRY_SALES_2009_2010_SQL,
        True,
    ),
    "period_sales_by_customer": (jobs.period_sales_by_customer, reports.PERIOD_SALES_BY_CUSTOMER_2009_2010_SQL, False),
    "period_sales_by_genre": (jobs.period_sales_by_genre, reports.PERIOD_SALES_BY_GENRE_2009_2010_SQL, False),
    "period_sales_by_artist": (jobs.period_sales_by_artist, reports.PERIOD_SALES_BY_ARTIST_2009_2010_SQL, False),
    "period_sales_by_customer_country": (
        jobs.period_sales_by_customer_country,
        reports.PERIOD_SALES_BY_CUSTOMER_COUNTRY_2009_2010_SQL,
        False,
    ),
    "period_sales_by_billing_country": (
        jobs.period_sales_by_billing_country,
        reports.PERIOD_SALES_BY_BILLING_COUNTRY_2009_2010_SQL,
        False,
    ),
    "customer_key_lookup": (jobs.customer_key_lookup, reports.CUSTOMER_KEY_LOOKUP_SQL, False),
    "publish_report_views": (jobs.publish_report_views, publish.PUBLISH_REPORT_VIEWS_SQL, False),
    "monthly_revenue": (jobs.monthly_revenue, timeseries.MONTHLY_REVENUE_SQL, False),
    "monthly_revenue_by_genre": (jobs.monthly_revenue_by_genre, timeseries.MONTHLY_REVENUE_BY_GENRE_SQL, False),
    "yearly_revenue_by_customer_country": (
        jobs.yearly_revenue_by_customer_country,
        timeseries.YEARLY_REVENUE_BY_CUSTOMER_COUNTRY_SQL,
        False,
    ),
    "quarterly_revenue_by_billing_country": (
        jobs.quarterly_revenue_by_billing_country,
        timeseries.QUARTERLY_REVENUE_BY_BILLING_COUNTRY_SQL,
        False,
    ),
    "daily_running_revenue": (jobs.daily_running_revenue, timeseries.DAILY_RUNNING_REVENUE_SQL, False),
    "genre_year_over_year": (jobs.genre_year_over_year, timeseries.GENRE_YEAR_OVER_YEAR_SQL, False),
    "weekday_sales_pattern": (jobs.weekday_sales_pattern, timeseries.WEEKDAY_SALES_PATTERN_SQL, False),
    "refunds_by_month": (jobs.refunds_by_month, timeseries.REFUNDS_BY_MONTH_SQL, False),
    "late_arrival_report": (jobs.late_arrival_report, timeseries.LATE_ARRIVAL_REPORT_SQL, False),
    "sales_by_album": (jobs.sales_by_album, catalog.SALES_BY_ALBUM_SQL, False),
    "media_type_sales": (jobs.media_type_sales, catalog.MEDIA_TYPE_SALES_SQL, False),
    "price_point_sales": (jobs.price_point_sales, catalog.PRICE_POINT_SALES_SQL, False),
    "tracks_never_sold": (jobs.tracks_never_sold, catalog.TRACKS_NEVER_SOLD_SQL, False),
    "genre_revenue_share": (jobs.genre_revenue_share, catalog.GENRE_REVENUE_SHARE_SQL, False),
    "artist_revenue_concentration": (
        jobs.artist_revenue_concentration,
        catalog.ARTIST_REVENUE_CONCENTRATION_SQL,
        False,
    ),
    "top_artists_per_genre": (jobs.top_artists_per_genre, catalog.TOP_ARTISTS_PER_GENRE_SQL, False),
    "top_tracks_per_year": (jobs.top_tracks_per_year, catalog.TOP_TRACKS_PER_YEAR_SQL, False),
    "customer_lifetime_summary": (jobs.customer_lifetime_summary, customers.CUSTOMER_LIFETIME_SUMMARY_SQL, False),
    "customer_rfm_scores": (jobs.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL, False),
    "customer_cohort_retention": (jobs.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL, False),
    "new_vs_returning_customers": (jobs.new_vs_returning_customers, customers.NEW_VS_RETURNING_CUSTOMERS_SQL, False),
    "cross_border_invoices": (jobs.cross_border_invoices, customers.CROSS_BORDER_INVOICES_SQL, False),
    "customers_without_sales": (jobs.customers_without_sales, customers.CUSTOMERS_WITHOUT_SALES_SQL, False),
    "dormant_customers": (jobs.dormant_customers, customers.DORMANT_CUSTOMERS_SQL, False),
    "customer_genre_affinity": (jobs.customer_genre_affinity, customers.CUSTOMER_GENRE_AFFINITY_SQL, False),
    "customer_country_changes": (jobs.customer_country_changes, customers.CUSTOMER_COUNTRY_CHANGES_SQL, False),
    "current_customer_snapshot": (jobs.current_customer_snapshot, customers.CURRENT_CUSTOMER_SNAPSHOT_SQL, False),
    "sales_by_current_customer_country": (
        jobs.sales_by_current_customer_country,
        customers.SALES_BY_CURRENT_CUSTOMER_COUNTRY_SQL,
        False,
    ),
    "customer_yearly_pivot": (jobs.customer_yearly_pivot, customers.CUSTOMER_YEARLY_PIVOT_SQL, False),
    "customer_version_date_mismatch": (
        jobs.customer_version_date_mismatch,
        customers.CUSTOMER_VERSION_DATE_MISMATCH_SQL,
        False,
    ),
    "top_customers_per_country": (jobs.top_customers_per_country, customers.TOP_CUSTOMERS_PER_COUNTRY_SQL, False),
    "customer_revenue_deciles": (jobs.customer_revenue_deciles, customers.CUSTOMER_REVENUE_DECILES_SQL, False),
    "customer_billing_country_matrix": (
        jobs.customer_billing_country_matrix,
        customers.CUSTOMER_BILLING_COUNTRY_MATRIX_SQL,
        False,
    ),
    "sales_by_valid_customer_country": (
        jobs.sales_by_valid_customer_country,
        customers.SALES_BY_VALID_CUSTOMER_COUNTRY_SQL,
        False,
    ),
    "monthly_revenue_restatements": (
        jobs.monthly_revenue_restatements,
        timeseries.MONTHLY_REVENUE_RESTATEMENTS_SQL,
        False,
    ),
    "revenue_overcount_by_month": (jobs.revenue_overcount_by_month, quality.REVENUE_OVERCOUNT_BY_MONTH_SQL, False),
    "star_input_check": (jobs.star_input_check, quality.STAR_INPUT_CHECK_SQL, False),
    "unmatched_fact_rows": (jobs.unmatched_fact_rows, quality.UNMATCHED_FACT_ROWS_SQL, False),
    "duplicate_fact_rows": (jobs.duplicate_fact_rows, quality.DUPLICATE_FACT_ROWS_SQL, False),
    "redelivered_invoice_lines": (jobs.redelivered_invoice_lines, quality.REDELIVERED_INVOICE_LINES_SQL, False),
    "deduplicated_fact": (jobs.deduplicated_fact, quality.DEDUPLICATED_FACT_SQL, False),
    "report_reconciliation": (jobs.report_reconciliation, quality.REPORT_RECONCILIATION_SQL, False),
    "invoice_consistency_check": (jobs.invoice_consistency_check, quality.INVOICE_CONSISTENCY_CHECK_SQL, False),
    "attribute_spelling_variants": (jobs.attribute_spelling_variants, quality.ATTRIBUTE_SPELLING_VARIANTS_SQL, False),
    "fact_export_by_year": (jobs.fact_export_by_year, quality.FACT_EXPORT_BY_YEAR_SQL, False),
    "invoice_totals": (jobs.invoice_totals, invoices.INVOICE_TOTALS_SQL, False),
    "invoice_size_distribution": (jobs.invoice_size_distribution, invoices.INVOICE_SIZE_DISTRIBUTION_SQL, False),
    "average_invoice_value_by_country": (
        jobs.average_invoice_value_by_country,
        invoices.AVERAGE_INVOICE_VALUE_BY_COUNTRY_SQL,
        False,
    ),
    "sales_cube_genre_country_year": (
        jobs.sales_cube_genre_country_year,
        invoices.SALES_CUBE_GENRE_COUNTRY_YEAR_SQL,
        False,
    ),
    "artist_co_purchase_pairs": (jobs.artist_co_purchase_pairs, basket.ARTIST_CO_PURCHASE_PAIRS_SQL, False),
    "artist_communities": (jobs.artist_communities, basket.ARTIST_COMMUNITIES_SQL, False),
    "incremental_fact_merge": (jobs.incremental_fact_merge, quality.DEDUPLICATED_FACT_SQL, False),
    "streaming_fact_ingest": (jobs.streaming_fact_ingest, quality.DEDUPLICATED_FACT_SQL, False),
    "streaming_genre_totals": (jobs.streaming_genre_totals, timeseries.GENRE_TOTALS_SQL, False),
    "streaming_hourly_load_revenue": (jobs.streaming_hourly_load_revenue, timeseries.HOURLY_LOAD_REVENUE_SQL, False),
    "streaming_customer_running_totals": (
        jobs.streaming_customer_running_totals,
        timeseries.CUSTOMER_RUNNING_TOTALS_SQL,
        False,
    ),
}
