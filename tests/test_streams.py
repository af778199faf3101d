"""Test streaming jobs with late and duplicate calls across multiple batches and restarts."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from svframes.definitions import build_sql_statement
from svframes.streaming import calls as streams
from tests.comparison import assert_matches_sql, list_part_files, collect_sorted
from tests.tables import START, call, write_input_tables


def delete_last_commit(out_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max((out_dir / "checkpoint" / "commits").glob("[0-9]"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.mark.parametrize("job", streams.__all__)
def test_output_is_exactly_once_across_restarts_and_replays(
    spark, awkward, awkward_rows, tmp_path, job
):
    calls = awkward_rows["sv_calls"]
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    write_input_tables(
        data_dir,
        feature_tracks=awkward_rows["feature_tracks"],
        gene_ids=awkward_rows["gene_ids"],
    )

    def append_and_run(batch: list[dict]):
        return getattr(streams, job)(
            spark, write_input_tables(data_dir, sv_calls=batch), str(out_dir)
        )

    append_and_run(calls[:1000])
    append_and_run(calls[800:2000])
    delete_last_commit(out_dir)
    assert_matches_sql(
        append_and_run(calls[2000:] + calls[:300]), awkward, build_sql_statement(job)
    )


def test_rows_written_per_sample_stay_constant(spark, tmp_path):
    cumulative_row_counts = []
    for sample in range(3):
        calls = [
            call(50 * sample + site, site, call_set="recall", sample_name=f"S{sample}")
            for site in range(50)
        ]
        sites_df = streams.stream_site_carriers(
            spark,
            write_input_tables(tmp_path / "data", sv_calls=calls),
            str(tmp_path / "out"),
        )
        cumulative_row_counts.append(
            sum(
                pq.read_metadata(part).num_rows
                for part in list_part_files(tmp_path / "out")
            )
        )
    assert cumulative_row_counts == [100, 200, 300]
    assert not any(dtype.startswith("array") for _, dtype in sites_df.dtypes)
    assert set(collect_sorted(sites_df, "n_samples", "n_hom_alt")) == {(3, 3)}


def test_one_hour_session_gap_is_inclusive_within_and_across_batches(spark, tmp_path):
    def run_and_get_session_sizes(*offsets_seconds: int) -> list[int]:
        calls = [
            call(offset, called_at=START + timedelta(seconds=offset))
            for offset in offsets_seconds
        ]
        data_dir = write_input_tables(tmp_path / "data", sv_calls=calls)
        sessions_df = streams.stream_delivery_sessions(
            spark, data_dir, str(tmp_path / "out")
        )
        return [
            n_calls for _, n_calls in collect_sorted(sessions_df, "first_at", "n_calls")
        ]

    assert run_and_get_session_sizes(0, 3600, 7201, 14_401) == [2, 1, 1]
    assert run_and_get_session_sizes(10_801, 18_002) == [2, 3, 1]


def test_state_store_config_does_not_leak_into_spark_session(spark, empty):
    streams.stream_filter_calls(spark, empty)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
