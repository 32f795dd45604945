"""Test that the streaming appearance upsert ranks only rows with potentially duplicate IDs."""

from datetime import datetime

import pytest

from squadworth.operators import ranking
from squadworth.streaming import jobs, sink
from tests import league
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("words, most_ranked", [(2**20, 30), (1, 300)])
def test_rows_with_unique_ids_are_not_shuffled(
    spark, tmp_path, monkeypatch, words, most_ranked
):
    ranked_counts = []
    original_greatest_per_key = ranking.greatest_per_key

    def greatest_per_key_spy(df, *args):
        ranked_counts.append(df.count())
        return original_greatest_per_key(df, *args)

    monkeypatch.setattr(ranking, "greatest_per_key", greatest_per_key_spy)
    monkeypatch.setattr(ranking, "REPEAT_WORDS", words)
    initial_rows = [
        {"appearance_id": f"a{i:04d}", "goals": 1, "loaded_at": datetime(2023, 1, 1)}
        for i in range(1000)
    ]
    updated_rows = [
        row | {"goals": None, "loaded_at": datetime(2023, 1, 2)}
        for row in initial_rows[:10]
    ]
    input_dir = league.write_sources(
        tmp_path, appearances=updated_rows + initial_rows + updated_rows
    )
    original_conf = {
        key: spark.conf.get(key) for key in (sink.SPLIT_SIZE, sink.SHUFFLE_PARTITIONS)
    }
    actual = collect_sorted_rows(
        jobs.stream_appearance_upsert(spark, input_dir), "appearance_id", "goals"
    )
    assert actual == [
        (row["appearance_id"], row["goals"]) for row in updated_rows + initial_rows[10:]
    ]
    assert 30 <= sum(ranked_counts) <= most_ranked
    assert {key: spark.conf.get(key) for key in original_conf} == original_conf
