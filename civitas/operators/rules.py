"""Ordered repair rules over one frame, with an audit of the rows each rule touched.

A cleaning step is a list of rules applied in order. Each rule flags the rows it applies to on the
state left by the rules before it, then either deletes them or rewrites some columns. Deletion only
marks the row, so the chain is a few narrow projections: the cleaned rows and the audit (one row
per (rule, touched row), holding the row as it was just before the rule) come from the same plan.

Conditions and new values are SQL templates: ``{name}`` stands for the column's current value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALIVE = "_alive"
AUDIT = "_audit"


@dataclass(frozen=True)
class Rule:
    """``name``: audit label; ``when``: SQL condition; ``delete`` or ``assign`` (column -> SQL)."""

    name: str
    when: str
    delete: bool = False
    assign: Mapping[str, str] = field(default_factory=dict)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def apply_rules(df: DataFrame, rules: Sequence[Rule], columns: Sequence[str] | None = None) -> DataFrame:
    """Annotate ``df`` with ``_alive`` and ``_audit`` after running ``rules`` in order.

    One projection per rule: it adds the rule's flag and audit entry and rewrites its columns.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    refs = {name: _q(name) for name in df.columns}
    out = df.selectExpr("*", f"true AS {ALIVE}")
    row = "named_struct(" + ", ".join(f"'{c}', {_q(c)}" for c in columns) + ")"
    for i, rule in enumerate(rules):
        cond = rule.when.format(**refs)
        flag = f"({ALIVE} AND coalesce(({cond}), false))"
        exprs = [f"{flag} AS _flag{i}",
                 f"CASE WHEN {flag} THEN named_struct('rule', '{rule.name}', 'row', {row}) END AS _audit{i}"]
        kept = [c for c in out.columns if c not in rule.assign and c != ALIVE]
        if rule.delete:
            exprs.append(f"({ALIVE} AND NOT {flag}) AS {ALIVE}")
        else:
            exprs.append(ALIVE)
            exprs += [f"CAST(CASE WHEN {flag} THEN ({value.format(**refs)}) ELSE {_q(name)} END "
                      f"AS {types[name]}) AS {_q(name)}" for name, value in rule.assign.items()]
        out = out.selectExpr(*[_q(c) for c in kept], *exprs).drop(f"_flag{i}")
    audits = ", ".join(f"_audit{i}" for i in range(len(rules)))
    audit = f"filter(array({audits}), e -> e IS NOT NULL)" if rules else "array()"
    return out.selectExpr(*[_q(c) for c in columns], ALIVE, f"{audit} AS {AUDIT}")


def kept_rows(annotated: DataFrame, columns: Sequence[str]) -> DataFrame:
    return annotated.where(F.col(ALIVE)).select(*columns)


def audit_rows(annotated: DataFrame) -> DataFrame:
    """One row per (rule, touched row): ``rule`` plus the row's columns before the rule."""
    return annotated.where(f"size({AUDIT}) > 0").selectExpr(f"explode({AUDIT}) AS a").selectExpr("a.rule", "a.row.*")


def run_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(cleaned rows, audit rows) of ``rules`` applied to ``df``."""
    annotated = apply_rules(df, rules)
    return kept_rows(annotated, df.columns), audit_rows(annotated)
