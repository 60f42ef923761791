"""The stop-times stream over headed CSV files written by the test (made-up rows)."""

from __future__ import annotations

import os

import pytest

from civitas.streaming.stop_times_load import read_loaded, start_stop_times_load

HEADER = ("trip_id,arrival_time,departure_time,stop_id,stop_sequence,stop_headsign,pickup_type,"
          "drop_off_type,shape_dist_traveled\n")


def _land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, "." + name)
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(line + "\n" for line in lines))
    os.replace(tmp, os.path.join(folder, name))


def test_csv_stream_appends_across_restart(spark, tmp_path):
    landing, table, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    _land(landing, "a.csv", ['T1,25:10:00,25:10:00,S1,1,,0,,"""3.5"""', "T1,9:00:00,9:00:00,S2,2,Hd,,1,"])
    start_stop_times_load(spark, landing, table, checkpoint, source_format="csv").awaitTermination()
    _land(landing, "b.csv", ["T2,10:00:00,10:00:00,S1,1,,,,", "T2,10:00:00,10:00:00,S1,1,,,,"])
    start_stop_times_load(spark, landing, table, checkpoint, source_format="csv").awaitTermination()
    rows = sorted(read_loaded(spark, table).collect(), key=lambda r: (r.trip_id, r.stop_id, r.stop_sequence))
    assert len(rows) == 4  # the repeated source row stays repeated, nothing is loaded twice
    assert rows[0].shape_dist_traveled == 3.5 and rows[0].arrival_time == "25:10:00"
    assert rows[1].stop_headsign == "Hd" and rows[1].pickup_type is None


def test_csv_stream_stops_on_bad_value(spark, tmp_path):
    landing = str(tmp_path / "in")
    _land(landing, "a.csv", ["T1,1:00:00,1:00:00,S1,one,,,,"])
    query = start_stop_times_load(spark, landing, str(tmp_path / "out"), str(tmp_path / "cp"),
                                  source_format="csv")
    with pytest.raises(Exception):
        query.awaitTermination()
