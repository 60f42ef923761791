"""GTFS CSV loading and stop-time typing, on small files written by the test (made-up feed)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from civitas.sources import gtfs
from civitas.sources.gtfs import STOP_TIMES_TEXT_SCHEMA, read_gtfs, stage_stop_times


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture()
def feed(tmp_path):
    d = str(tmp_path)
    _write(d, "routes.txt", 'route_id,agency_id,route_short_name,route_long_name,route_type,route_color,route_text_color\n'
                            'R1,A,1,"Main St ""Express""",3,,\n')
    _write(d, "trips.txt", "route_id,service_id,trip_id,shape_id,trip_headsign,direction_id\n"
                           "R1,S1,T1,SH1,City,0\nR1,S1,T2,,,\n")
    _write(d, "calendar.txt", "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date\n"
                              "S1,1,1,1,1,1,0,0,20230115,20231231\n")
    _write(d, "stop_times.txt", "trip_id,arrival_time,departure_time,stop_id,stop_sequence,stop_headsign,"
                                "pickup_type,drop_off_type,shape_dist_traveled\n"
                                'T1,25:10:00,25:10:00,S9,1,,0,,"""12.5"""\n'
                                "T1,9:05:00,9:05:00,S8,2,Town,,1,\n")
    return d


def test_read_gtfs(spark, feed):
    tables = read_gtfs(spark, feed, tables=["routes", "trips", "calendar", "stop_times"],
                       trips_file_columns=["route_id", "service_id", "trip_id", "shape_id",
                                           "trip_headsign", "direction_id"])
    route = tables["routes"].collect()[0]
    assert route.route_long_name == 'Main St "Express"' and route.route_color is None
    trips = {r.trip_id: r for r in tables["trips"].collect()}
    assert trips["T1"].shape_id == "SH1" and trips["T1"].direction_id == 0 and trips["T2"].direction_id is None
    assert tables["calendar"].collect()[0].start_date == dt.date(2023, 1, 15)
    st = {r.stop_sequence: r for r in tables["stop_times"].collect()}
    assert st[1].arrival_time == "25:10:00" and st[1].shape_dist_traveled == 12.5
    assert st[2].arrival_time == "9:05:00" and st[2].pickup_type is None and st[2].shape_dist_traveled is None


def test_stage_stop_times_text_rules(spark):
    rows = [("T", "1:00:00", "1:00:00", "S", "", "", "", "", '"4.5"'),
            ("T", "", "", "S", "3", "Hd", "1", "0", "7"),
            ("T", None, None, "S", None, None, None, None, None)]
    df = stage_stop_times(spark.createDataFrame(rows, STOP_TIMES_TEXT_SCHEMA))
    got = df.collect()
    assert got[0].stop_sequence is None and got[0].stop_headsign is None and got[0].shape_dist_traveled == 4.5
    assert (got[1].stop_sequence, got[1].pickup_type, got[1].shape_dist_traveled) == (3, 1, 7.0)
    assert got[1].arrival_time == "" and got[2].stop_sequence is None


def test_uncastable_value_fails(spark):
    rows = [("T", "", "", "S", "x1", "", "", "", "")]
    with pytest.raises((PySparkException, Py4JJavaError)):
        stage_stop_times(spark.createDataFrame(rows, STOP_TIMES_TEXT_SCHEMA)).collect()


def test_area_lookup(spark, tmp_path):
    from civitas.sources.gtfs import read_area_lookup
    path = tmp_path / "sal.csv"
    path.write_text("MB_CODE_2021,SAL_CODE_2021,SAL_NAME_2021,STATE_CODE_2021,STATE_NAME_2021,"
                    "AUS_CODE_2021,AUS_NAME_2021,AREA_ALBERS_SQKM,ASGS_LOCI_URI_2021\n"
                    "20000000001,00123,Hurstbar,2,Victoria,AUS,Australia,0.25,http://example.invalid/1\n")
    row = read_area_lookup(spark, str(path), "sal").collect()[0]
    assert row.sal_code_2021 == "00123" and row.area_albers_sqkm == 0.25


def test_only_files_with_inner_line_breaks_are_read_whole(spark, tmp_path):
    # Headsigns made up for the test.
    head = "trip_id,route_id,service_id,trip_headsign,direction_id,shape_id"
    files = {"plain": ('T1,R,S,"City, ""Loop""",0,', False, 'City, "Loop"'), "broken": ('T1,R,S,"City\nLoop",0,', True, "City\nLoop"),
             "returned": ('T1,R,S,"City\rLoop",0,', True, "City\rLoop")}
    for name, (line, broken, headsign) in files.items():
        for end in ("\n", "\r\n"):
            path = tmp_path / f"{name}{len(end)}.txt"
            path.write_bytes(f"{head}{end}{line}{end}".encode())
            assert gtfs.has_inner_line_breaks(spark, str(path)) == broken
            rows = gtfs.read_csv(spark, str(path), gtfs.GTFS_SCHEMAS["trips"], multiline=None).collect()
            assert [r.trip_headsign for r in rows] == [headsign]
