import os

import pytest

from earworm.plans import listening
from earworm.plans import listening_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (listening.daily_active_listeners, sql.DAILY_ACTIVE_LISTENERS_SQL),
    (listening.listener_daily_minutes, sql.LISTENER_DAILY_MINUTES_SQL),
    (listening.hourly_listening_profile, sql.HOURLY_LISTENING_PROFILE_SQL),
    (listening.listener_activity_summary, sql.LISTENER_ACTIVITY_SUMMARY_SQL),
    (listening.artist_play_counts, sql.ARTIST_PLAY_COUNTS_SQL),
    (listening.top_artists_per_listener, sql.TOP_ARTISTS_PER_LISTENER_SQL),
    (listening.track_first_last_play, sql.TRACK_FIRST_LAST_PLAY_SQL),
    (listening.weekly_top_tracks, sql.WEEKLY_TOP_TRACKS_SQL),
    (listening.monthly_top_tracks_per_listener, sql.MONTHLY_TOP_TRACKS_PER_LISTENER_SQL),
    (listening.rising_tracks_week_over_week, sql.RISING_TRACKS_WEEK_OVER_WEEK_SQL),
    (listening.top_tracks_rolling_30d, sql.TOP_TRACKS_ROLLING_30D_SQL),
    (listening.listener_monthly_retention, sql.LISTENER_MONTHLY_RETENTION_SQL),
    (listening.longest_daily_streaks, sql.LONGEST_DAILY_STREAKS_SQL),
    (listening.new_track_discoveries, sql.NEW_TRACK_DISCOVERIES_SQL),
    (listening.listener_track_affinity, sql.LISTENER_TRACK_AFFINITY_SQL),
    (listening.listener_feature_profile, sql.LISTENER_FEATURE_PROFILE_SQL),
    (listening.daily_mood_trend, sql.DAILY_MOOD_TREND_SQL),
    (listening.tempo_histogram, sql.TEMPO_HISTOGRAM_SQL),
    (listening.listening_sessions, sql.LISTENING_SESSIONS_SQL),
    (listening.repeat_runs, sql.REPEAT_RUNS_SQL),
    (listening.plays_cut_short, sql.PLAYS_CUT_SHORT_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listening_job_matches_sql(spark, data_root, job, statement, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such table folder")
    assert_same_rows(job(spark, folder), statement, folder)
