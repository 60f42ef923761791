"""Column profiles against plain Python over whole tables."""

import pytest

from civitas.plans.audit import column_profile_job
from civitas.sources.tables import Sources
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_column_profile(spark, scale):
    found = {(r.table_name, r.column_name): r for r in column_profile_job(spark, data_dir(scale)).collect()}
    src = Sources(spark, data_dir(scale))
    for name in {t for t, _ in found}:
        table = src.table(name)
        rows = table.collect()
        assert [c for t, c in sorted(found, key=lambda k: found[k].column_position) if t == name] == table.columns
        for at, (column, kind) in enumerate(table.dtypes, 1):
            values = [r[column] for r in rows]
            longest = max((len(v) for v in values if v is not None), default=None) if kind == "string" else None
            r = found[name, column]
            assert (r.column_position, r.data_type, r.null_count, r.max_length) == (at, kind, values.count(None), longest)
