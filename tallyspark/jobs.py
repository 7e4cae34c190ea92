"""The catalogue of jobs: name, function of ``(spark, source)`` and, where one exists, the DuckDB check SQL.

Used by the command line (``python -m tallyspark``) and by the test suite.
"""

from __future__ import annotations

from tallyspark.plans import athletes, careers, catalog, entries, estimates, history, loading, medals, models, networks, relational, search
from tallyspark.streaming import catalog as stream_catalog
from tallyspark.streaming import entries as stream_entries

# name -> (job function taking (spark, source), DuckDB SQL restating its result or None)
JOBS = {
    "gold_medals_per_athlete": (athletes.gold_medals_per_athlete, athletes.GOLD_MEDALS_PER_ATHLETE_SQL),
    "gold_medals_per_athlete_age": (athletes.gold_medals_per_athlete_age, athletes.GOLD_MEDALS_PER_ATHLETE_AGE_SQL),
    "athlete_latest_age_gold": (athletes.athlete_latest_age_gold, athletes.ATHLETE_LATEST_AGE_GOLD_SQL),
    "top_performances": (athletes.top_performances, athletes.TOP_PERFORMANCES_SQL),
    "medal_tallies_without_games": (athletes.medal_tallies_without_games, athletes.MEDAL_TALLIES_WITHOUT_GAMES_SQL),
    "female_entry_counts": (athletes.female_entry_counts, athletes.FEMALE_ENTRY_COUNTS_SQL),
    "female_participation_leaders": (athletes.female_participation_leaders, athletes.FEMALE_PARTICIPATION_LEADERS_SQL),
    "female_participation_running_leaders": (
        athletes.female_participation_running_leaders,
        athletes.FEMALE_PARTICIPATION_RUNNING_LEADERS_SQL,
    ),
    "medal_indicator_flags": (athletes.medal_indicator_flags, athletes.MEDAL_INDICATOR_FLAGS_SQL),
    "normalize_catalog": (catalog.normalize_catalog, catalog.NORMALIZE_CATALOG_SQL),
    "titles_added_in_year": (catalog.titles_added_in_year, catalog.TITLES_ADDED_IN_YEAR_SQL),
    "tv_shows_per_country": (catalog.tv_shows_per_country, catalog.TV_SHOWS_PER_COUNTRY_SQL),
    "titles_per_genre": (catalog.titles_per_genre, catalog.TITLES_PER_GENRE_SQL),
    "top_actors": (catalog.top_actors, catalog.TOP_ACTORS_SQL),
    "top_genre_per_actor": (catalog.top_genre_per_actor, catalog.TOP_GENRE_PER_ACTOR_SQL),
    "titles_added_per_year_by_type": (catalog.titles_added_per_year_by_type, catalog.TITLES_ADDED_PER_YEAR_BY_TYPE_SQL),
    "catalog_growth_monthly": (catalog.catalog_growth_monthly, catalog.CATALOG_GROWTH_MONTHLY_SQL),
    "titles_per_decade_and_genre": (catalog.titles_per_decade_and_genre, catalog.TITLES_PER_DECADE_AND_GENRE_SQL),
    "top_directors": (catalog.top_directors, catalog.TOP_DIRECTORS_SQL),
    "country_genre_counts": (catalog.country_genre_counts, catalog.COUNTRY_GENRE_COUNTS_SQL),
    "genre_cooccurrence": (catalog.genre_cooccurrence, catalog.GENRE_COOCCURRENCE_SQL),
    "release_to_added_lag": (catalog.release_to_added_lag, catalog.RELEASE_TO_ADDED_LAG_SQL),
    "duration_stats_per_genre": (catalog.duration_stats_per_genre, catalog.DURATION_STATS_PER_GENRE_SQL),
    "rating_distribution_per_type": (catalog.rating_distribution_per_type, catalog.RATING_DISTRIBUTION_PER_TYPE_SQL),
    "catalog_missing_fields_report": (catalog.catalog_missing_fields_report, catalog.CATALOG_MISSING_FIELDS_REPORT_SQL),
    "actor_filmography": (catalog.actor_filmography, catalog.ACTOR_FILMOGRAPHY_SQL),
    "costar_pairs_top": (catalog.costar_pairs_top, catalog.COSTAR_PAIRS_TOP_SQL),
    "director_actor_collaborations": (catalog.director_actor_collaborations, catalog.DIRECTOR_ACTOR_COLLABORATIONS_SQL),
    "actor_country_reach": (catalog.actor_country_reach, catalog.ACTOR_COUNTRY_REACH_SQL),
    "title_keyword_search": (catalog.title_keyword_search, catalog.TITLE_KEYWORD_SEARCH_SQL),
    "title_change_log": (catalog.title_change_log, catalog.TITLE_CHANGE_LOG_SQL),
    "medal_table_per_games": (medals.medal_table_per_games, medals.MEDAL_TABLE_PER_GAMES_SQL),
    "medal_table_all_time": (medals.medal_table_all_time, medals.MEDAL_TABLE_ALL_TIME_SQL),
    "medal_table_team_events_once": (medals.medal_table_team_events_once, medals.MEDAL_TABLE_TEAM_EVENTS_ONCE_SQL),
    "athlete_career_summary": (medals.athlete_career_summary, medals.ATHLETE_CAREER_SUMMARY_SQL),
    "multi_sport_athletes": (medals.multi_sport_athletes, medals.MULTI_SPORT_ATHLETES_SQL),
    "medalist_age_extremes": (medals.medalist_age_extremes, medals.MEDALIST_AGE_EXTREMES_SQL),
    "top_athletes_all_time": (medals.top_athletes_all_time, medals.TOP_ATHLETES_ALL_TIME_SQL),
    "medal_streaks": (medals.medal_streaks, medals.MEDAL_STREAKS_SQL),
    "committee_first_gold": (medals.committee_first_gold, medals.COMMITTEE_FIRST_GOLD_SQL),
    "event_podiums": (medals.event_podiums, medals.EVENT_PODIUMS_SQL),
    "committee_switchers": (medals.committee_switchers, medals.COMMITTEE_SWITCHERS_SQL),
    "female_share_per_games": (entries.female_share_per_games, entries.FEMALE_SHARE_PER_GAMES_SQL),
    "sport_participation_trend": (entries.sport_participation_trend, entries.SPORT_PARTICIPATION_TREND_SQL),
    "games_host_cities": (entries.games_host_cities, entries.GAMES_HOST_CITIES_SQL),
    "age_quantiles_per_sport": (entries.age_quantiles_per_sport, entries.AGE_QUANTILES_PER_SPORT_SQL),
    "body_stats_per_sport": (entries.body_stats_per_sport, entries.BODY_STATS_PER_SPORT_SQL),
    "entries_quality_profile": (entries.entries_quality_profile, entries.ENTRIES_QUALITY_PROFILE_SQL),
    "repeated_entries": (entries.repeated_entries, entries.REPEATED_ENTRIES_SQL),
    "athlete_name_variants": (entries.athlete_name_variants, entries.ATHLETE_NAME_VARIANTS_SQL),
    "load_athlete_event_files": (loading.load_athlete_event_files, loading.LOAD_ATHLETE_EVENT_FILES_SQL),
    "entry_files_quarantine": (loading.entry_files_quarantine, loading.ENTRY_FILES_QUARANTINE_SQL),
    "load_catalog_documents": (loading.load_catalog_documents, loading.LOAD_CATALOG_DOCUMENTS_SQL),
    "export_catalog_documents": (loading.export_catalog_documents, loading.EXPORT_CATALOG_DOCUMENTS_SQL),
    "read_keyed_result_files": (loading.read_keyed_result_files, loading.READ_KEYED_RESULT_FILES_SQL),
    "upsert_titles": (loading.upsert_titles, loading.UPSERT_TITLES_SQL),
    "catalog_document_reconciliation": (loading.catalog_document_reconciliation, loading.CATALOG_DOCUMENT_RECONCILIATION_SQL),
    "stream_load_entry_files": (stream_entries.stream_load_entry_files, stream_entries.STREAM_LOAD_ENTRY_FILES_SQL),
    "stream_medal_tally_per_committee": (stream_entries.stream_medal_tally_per_committee, stream_entries.STREAM_MEDAL_TALLY_PER_COMMITTEE_SQL),
    "stream_medal_tally_per_games": (stream_entries.stream_medal_tally_per_games, stream_entries.STREAM_MEDAL_TALLY_PER_GAMES_SQL),
    "stream_distinct_entries": (stream_entries.stream_distinct_entries, stream_entries.STREAM_DISTINCT_ENTRIES_SQL),
    "stream_daily_arrivals": (stream_entries.stream_daily_arrivals, stream_entries.STREAM_DAILY_ARRIVALS_SQL),
    "stream_late_entries_watermarked": (
        stream_entries.stream_late_entries_watermarked,
        stream_entries.STREAM_LATE_ENTRIES_WATERMARKED_SQL,
    ),
    "stream_load_catalog_documents": (stream_catalog.stream_load_catalog_documents, stream_catalog.STREAM_LOAD_CATALOG_DOCUMENTS_SQL),
    "stream_title_upserts": (stream_catalog.stream_title_upserts, stream_catalog.STREAM_TITLE_UPSERTS_SQL),
    "approx_distinct_athletes_per_games": (estimates.approx_distinct_athletes_per_games, None),
    "approx_distinct_cast_per_country": (estimates.approx_distinct_cast_per_country, None),
    "approx_age_quantiles_per_sport": (estimates.approx_age_quantiles_per_sport, None),
    "approx_top_actors": (estimates.approx_top_actors, None),
    "sample_entries_per_sport": (estimates.sample_entries_per_sport, None),
    "costar_components": (networks.costar_components, networks.COSTAR_COMPONENTS_SQL),
    "actor_degrees_of_separation": (networks.actor_degrees_of_separation, networks.ACTOR_DEGREES_OF_SEPARATION_SQL),
    "actor_pagerank": (networks.actor_pagerank, networks.ACTOR_PAGERANK_SQL),
    "teammate_components": (networks.teammate_components, networks.TEAMMATE_COMPONENTS_SQL),
    "medal_probability_model": (models.medal_probability_model, None),
    "genre_from_description": (models.genre_from_description, None),
    "body_type_clusters": (models.body_type_clusters, None),
    "entry_load_report": (loading.entry_load_report, loading.ENTRY_LOAD_REPORT_SQL),
    "athlete_identity_resolution": (loading.athlete_identity_resolution, None),
    "committee_medal_trend": (medals.committee_medal_trend, medals.COMMITTEE_MEDAL_TREND_SQL),
    "catalog_version_stats": (catalog.catalog_version_stats, catalog.CATALOG_VERSION_STATS_SQL),
    "title_history": (history.title_history, history.TITLE_HISTORY_SQL),
    "similar_titles_above": (catalog.similar_titles_above, catalog.SIMILAR_TITLES_ABOVE_SQL),
    "catalog_search_index": (search.catalog_search_index, search.CATALOG_SEARCH_INDEX_SQL),
    "stream_titles_per_genre": (stream_catalog.stream_titles_per_genre, stream_catalog.STREAM_TITLES_PER_GENRE_SQL),
    "merge_landed_entries": (loading.merge_landed_entries, loading.MERGE_LANDED_ENTRIES_SQL),
    "family_profile_titles": (catalog.family_profile_titles, catalog.FAMILY_PROFILE_TITLES_SQL),
    "athlete_debuts": (careers.athlete_debuts, careers.ATHLETE_DEBUTS_SQL),
    "medal_forecast": (careers.medal_forecast, careers.MEDAL_FORECAST_SQL),
    "duplicate_title_candidates": (catalog.duplicate_title_candidates, catalog.DUPLICATE_TITLE_CANDIDATES_SQL),
    "credited_name_misspellings": (catalog.credited_name_misspellings, None),
    "athlete_register": (careers.athlete_register, careers.ATHLETE_REGISTER_SQL),
    "athlete_return_rates": (careers.athlete_return_rates, careers.ATHLETE_RETURN_RATES_SQL),
    "merge_archive_entries": (loading.merge_archive_entries, loading.MERGE_ARCHIVE_ENTRIES_SQL),
    "catalog_relational_tables": (relational.catalog_relational_tables, None),
}
