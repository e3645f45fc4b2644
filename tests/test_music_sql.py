"""Music jobs against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from recoflow.plans import music
from tests.compare import assert_same_rows, duck

CASES = [
    (music.load_artists_drop_bad, music.LOAD_ARTISTS_DROP_BAD_SQL),
    (music.load_artists_fill_bad, music.LOAD_ARTISTS_FILL_BAD_SQL),
    (music.artist_line_rejects, music.ARTIST_LINE_REJECTS_SQL),
    (music.load_aliases, music.LOAD_ALIASES_SQL),
    (music.item_play_totals, music.ITEM_PLAY_TOTALS_SQL),
    (music.most_played_artists, music.MOST_PLAYED_ARTISTS_SQL),
    (music.onboarding_artist_seeds, music.ONBOARDING_ARTIST_SEEDS_SQL),
    (music.new_user_artist_profiles, music.NEW_USER_ARTIST_PROFILES_SQL),
    (music.resolve_aliases, music.RESOLVE_ALIASES_SQL),
    (music.resolve_alias_chains, music.RESOLVE_ALIAS_CHAINS_SQL),
    (music.resolve_aliases_transitive, music.RESOLVE_ALIASES_TRANSITIVE_SQL),
    (music.alias_anomalies, music.ALIAS_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_music_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
