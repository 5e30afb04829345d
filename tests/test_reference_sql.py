"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from roundlake.plans import analysis, bronze, lake, modeling, silver
from roundlake.plans.reference_sql import reference_sql
from roundlake.streaming import silver_stream
from tests.conftest import TABLES, data_root, rows_multiset

JOBS = {
    "kill_events": silver.kill_events,
    "round_results": silver.round_results,
    "incendiary_throws": silver.incendiary_throws,
    "molotov_throws": silver.molotov_throws,
    "flame_throws": silver.flame_throws,
    "smoke_throws": silver.smoke_throws,
    "player_match_stats": silver.player_match_stats,
    "side_team_players": analysis.side_team_players,
    "bomb_plants": silver.bomb_plants,
    "bomb_defusals": silver.bomb_defusals,
    "bomb_explosions": silver.bomb_explosions,
    "silver_publish": silver.silver_publish,
    "silver_stream_publish": silver_stream.silver_stream_publish,
    "bronze_ingest": bronze.bronze_ingest_report,
    "bronze_match_count": bronze.bronze_match_count,
    "rejected_documents": bronze.rejected_documents,
    "insert_new_matches": bronze.insert_new_matches,
    "kills_with_rounds": analysis.kills_with_rounds,
    "analysis_frame": analysis.analysis_frame,
    "canonical_team_names": analysis.canonical_team_names,
    "round_winner_flags": analysis.round_winner_flags,
    "side_flags": analysis.side_flags,
    "assist_flags": analysis.assist_flags,
    "trimmed_kill_strings": analysis.trimmed_kill_strings,
    "kills_with_calibration": analysis.kills_with_calibration,
    "pixel_positions": analysis.pixel_positions,
    "calibration_wide": analysis.calibration_wide,
    "clean_kills": analysis.clean_kills,
    "nearest_landmark": analysis.nearest_landmark,
    "kills_at_landmark": analysis.kills_at_landmark,
    "landmark_kill_summary": analysis.landmark_kill_summary,
    "map_points": analysis.map_points,
    "kill_density_grid": analysis.kill_density_grid,
    "focus_round_win_rate": analysis.focus_round_win_rate,
    "weapon_outcome_counts": analysis.weapon_outcome_counts,
    "opening_kill_win_rate": analysis.opening_kill_win_rate,
    "kill_count_reconciliation": analysis.kill_count_reconciliation,
    "player_kill_reconciliation": analysis.player_kill_reconciliation,
    "candidate_features": modeling.candidate_features,
    "feature_target": modeling.feature_target,
    "complete_rows": modeling.complete_rows,
    "holdout_match": modeling.holdout_match,
    "label_dictionary": modeling.label_dictionary,
    "lake_routes": lake.lake_routes,
    "lake_manifest": lake.lake_manifest,
    "missing_lake_files": lake.missing_lake_files,
    "lake_layer_sizes": lake.lake_layer_sizes,
}

FOLDERS = ("sf0.001", "odd")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def test_every_reference_has_a_job():
    assert set(reference_sql()) - {"lake_sync"} <= set(JOBS)


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder_name):
    folder = os.path.join(data_root(), folder_name)
    df = JOBS[name](spark, folder)
    expected_cols, expected = duckdb_rows(folder, reference_sql()[name])
    assert df.columns == list(expected_cols)
    assert rows_multiset(df.collect()) == rows_multiset(expected)
