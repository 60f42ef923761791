"""The purchase-fact stream when its partials are merged between batches."""

from __future__ import annotations

import os
from pathlib import Path

from civitas.plans.cleaning import clean_customer_accounts
from civitas.plans.warehouse import fact_purchases_agg_job
from civitas.sources.tables import Sources
from civitas.streaming.purchase_facts import read_fact, start_purchase_fact_stream
from tests.conftest import data_dir
from tests.oracle import compare


def test_merged_partials_equal_the_batch_job(spark, tmp_path):
    src, landing, state = Sources(spark, data_dir("sf0.001")), tmp_path / "landing", tmp_path / "state"
    staged = tmp_path / "staged"
    src.purchases.repartition(5).write.parquet(str(staged))
    files = sorted(staged.glob("*.parquet"))
    landing.mkdir()

    def run(new: list[Path]) -> None:
        for file in new:
            os.replace(file, landing / file.name)
        start_purchase_fact_stream(spark, str(landing), src.equipment, clean_customer_accounts(src.customer_accounts), src.staff,
                                   str(tmp_path / "fact"), str(state), files_per_batch=1, batches_per_merge=2).awaitTermination()

    run(files[:3])
    merged = state / "merged"
    assert sorted(p.name for p in merged.iterdir()) == ["before=2"]
    # As after a crash: the last batch comes again, and the merge that it made was cut short.
    for mark in ("checkpoint/commits/2", "checkpoint/commits/.2.crc", "merged/before=2/_SUCCESS", "merged/before=2/._SUCCESS.crc"):
        (state / mark).unlink()
    run(files[3:])
    assert sorted(p.name for p in merged.iterdir()) == ["before=2", "before=4"]
    assert compare(read_fact(spark, str(tmp_path / "fact")).collect(), fact_purchases_agg_job(spark, data_dir("sf0.001")).collect()) == []
