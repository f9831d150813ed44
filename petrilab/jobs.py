"""Registry of command-line jobs, keyed by name and grouped by input type."""

from collections.abc import Callable

from petrilab.plans.epidemic import (
    curves,
    feed,
    forecasts,
    locations,
    questions,
    refresh,
    upstream,
)
from petrilab.plans.figures import charts, maps
from petrilab.plans.literature import articles, corpus, learning
from petrilab.plans.modelling import cars, vectors
from petrilab.plans.storage import inventory, maintenance, readers
from petrilab.streaming import case_feed
from petrilab.streaming.corpus import track_vocabulary
from petrilab.streaming.store import track_store_usage


def _index_by_name(*jobs: Callable) -> dict[str, Callable]:
    return {job.__name__: job for job in jobs}


DATASET_JOBS = _index_by_name(
    articles.approx_related_articles,
    articles.article_keywords,
    articles.article_phrases,
    articles.article_preview,
    articles.article_tf_idf,
    articles.article_tokens,
    articles.corpus_map_articles,
    articles.metadata_field_profile,
    articles.parse_article_metadata,
    articles.word_monthly_trends,
    articles.word_vocabulary,
    corpus.archive_entry_listing,
    learning.article_clusters,
    learning.article_mean_vectors,
    learning.article_subject_classifier,
    learning.article_topic_model,
    learning.nearest_words,
    learning.search_articles,
    learning.subject_classification_report,
    inventory.bucket_summary,
    inventory.buckets_exist,
    inventory.decode_object_text,
    inventory.infer_csv_column_types,
    inventory.list_bucket_objects,
    inventory.objects_already_stored,
    inventory.store_folder_usage,
    maintenance.store_add_missing,
    maintenance.store_put_objects,
    maintenance.store_remove_objects,
    maintenance.store_replay_requests,
    readers.describe_datasets,
    curves.cases_by_age_wide,
    curves.county_epidemic_curves,
    curves.site_calendar_grid,
    curves.state_outbreak_facets,
    feed.approx_positivity_breaks,
    feed.approx_reporting_sites,
    feed.case_reporting_delays,
    feed.feed_rolling_mean,
    feed.feed_running_totals,
    forecasts.forecast_backtest,
    forecasts.site_case_forecasts,
    forecasts.site_fitted_smoothing,
    forecasts.site_trend_lines,
    locations.case_location_clusters,
    locations.case_location_counties,
    locations.case_location_hexbins,
    questions.ask,
    questions.sql_case_rollup,
    questions.sql_site_turnover,
    questions.sql_top_counties_per_state,
    refresh.dataset_refresh_changes,
    refresh.refresh_case_reports,
    upstream.update_from_upstream,
    charts.car_measure_correlations,
    charts.car_model_palette_index,
    charts.car_scatter_chart,
    charts.crash_box_plots,
    charts.crash_mean_intervals,
    charts.crash_ranked_bars,
    charts.crash_rates_sorted,
    charts.daily_smoothed_lines,
    charts.mpg_density_curves,
    charts.nation_seven_day_events,
    charts.walk_facet_panels,
    maps.county_case_choropleth,
    maps.downloaded_map_viewports,
    maps.latest_rate_per_region,
    maps.map_layers,
    maps.unemployment_case_scatter,
    maps.unemployment_map_frames,
    cars.car_principal_components,
    cars.car_standardized_features,
    cars.mpg_least_squares,
    cars.mpg_ridge_cross_validation,
    cars.origin_logistic_classifier,
    cars.origin_random_forest,
    cars.origin_roc_curves,
    cars.seeded_random_columns,
    vectors.approx_nearest_vectors,
    vectors.nearest_vectors_to_probes,
    vectors.score_embeddings,
)

FILE_JOBS = _index_by_name(
    corpus.archive_heads,
    corpus.ingest_corpus,
    corpus.learn_corpus_vectors,
    corpus.unpack_corpus,
    maintenance.add_files,
    maintenance.load_buckets,
    readers.find_files,
    readers.read_csv_reports,
    readers.read_dataset_descriptions,
    readers.read_gzip_logs,
    readers.read_text_lines,
    maps.colour_downloaded_maps,
    maps.read_geojson,
)

STREAMING_JOBS = _index_by_name(
    case_feed.ingest_versions,
    case_feed.track_county_totals,
    case_feed.upsert_reports,
    case_feed.watch_feed,
    track_store_usage,
    track_vocabulary,
)
