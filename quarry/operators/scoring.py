"""Scoring with imported models: PMML regression tables and decision trees.

The model file is read once on the driver and turned into Column
expressions (a dot product with a logistic link, or nested ``when``
clauses), so scoring runs inside whole-stage code generation with no
per-row interpreter.  Only plain forms are accepted; anything else raises.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _children(el, name):
    return [c for c in el if _local(c.tag) == name]


@dataclass
class RegressionTable:
    intercept: float
    coefficients: dict[str, float]
    normalization: str
    target_category: str | None
    categories: list[str] = field(default_factory=list)


def parse_pmml_regression(text: str) -> RegressionTable:
    """A binary logistic regression from PMML: one RegressionModel whose tables hold only
    numeric predictors, normalised by ``logit`` (or ``softmax`` over two tables)."""
    root = ET.fromstring(text)
    models = [c for c in root if _local(c.tag).endswith("Model")]
    if len(models) != 1 or _local(models[0].tag) != "RegressionModel":
        raise ValueError("not a plain regression model")
    m = models[0]
    norm = m.get("normalizationMethod", "none")
    tables = _children(m, "RegressionTable")
    if norm not in ("logit", "softmax") or not 1 <= len(tables) <= 2:
        raise ValueError(f"unsupported regression model: normalization {norm}, {len(tables)} tables")
    for t in tables:
        extra = [c for c in t if _local(c.tag) not in ("NumericPredictor", "Extension")]
        if extra:
            raise ValueError("regression table has terms other than numeric predictors")
        for p in _children(t, "NumericPredictor"):
            if p.get("exponent", "1") not in ("1", "1.0"):
                raise ValueError("only linear numeric predictors are supported")
    main = tables[0]
    coefs = {p.get("name"): float(p.get("coefficient")) for p in _children(main, "NumericPredictor")}
    intercept = float(main.get("intercept", "0"))
    if len(tables) == 2:
        other = tables[1]
        if _children(other, "NumericPredictor") or float(other.get("intercept", "0")) != 0.0:
            raise ValueError("the table of the other category must be empty")
    cats = [t.get("targetCategory") for t in tables]
    return RegressionTable(intercept, coefs, norm, main.get("targetCategory"), [c for c in cats if c is not None])


def score_regression(df: DataFrame, model: RegressionTable, positive: str = "1", negative: str = "0") -> DataFrame:
    """Add ``probability_0``, ``probability_1`` and ``predicted_class``; inputs bind by column name.

    A row with a missing or NaN input gets nulls.
    """
    inputs = [F.col(n) for n in model.coefficients]
    valid = F.lit(True)
    for c in inputs:
        valid = valid & c.isNotNull() & ~F.isnan(c)
    z = F.lit(model.intercept)
    for name, w in model.coefficients.items():
        z = z + F.lit(w) * F.col(name).cast("double")
    if model.target_category == negative:  # the coefficients describe the other class
        z = -z
    elif model.target_category not in (None, positive):
        raise ValueError(f"the model describes class {model.target_category}")
    p1 = F.when(valid, F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
    return df.withColumn("probability_1", p1).withColumn("probability_0", F.lit(1.0) - F.col("probability_1")).withColumn(
        "predicted_class", F.when(F.col("probability_1").isNull(), F.lit(None)).when(F.col("probability_1") > 0.5, positive).otherwise(negative)
    )


_OPS = {
    "equal": lambda c, v: c == v,
    "notEqual": lambda c, v: c != v,
    "lessThan": lambda c, v: c < v,
    "lessOrEqual": lambda c, v: c <= v,
    "greaterThan": lambda c, v: c > v,
    "greaterOrEqual": lambda c, v: c >= v,
}


def _predicate(el) -> Column:
    kind = _local(el.tag)
    if kind == "True":
        return F.lit(True)
    if kind == "False":
        return F.lit(False)
    if kind == "SimplePredicate":
        col, op = F.col(el.get("field")), el.get("operator")
        if op == "isMissing":
            return col.isNull()
        if op == "isNotMissing":
            return col.isNotNull()
        if op not in _OPS:
            raise ValueError(f"unsupported operator {op}")
        x = col.cast("double")
        # a missing or NaN input leaves the predicate unknown, so the node is not taken
        return F.when(x.isNotNull() & ~F.isnan(x), _OPS[op](x, F.lit(float(el.get("value"))))).otherwise(F.lit(False))
    if kind == "CompoundPredicate" and el.get("booleanOperator") in ("and", "or"):
        parts = [_predicate(c) for c in el if _local(c.tag) != "Extension"]
        out = parts[0]
        for p in parts[1:]:
            out = (out & p) if el.get("booleanOperator") == "and" else (out | p)
        return out
    raise ValueError(f"unsupported predicate {kind}")


def _node_expr(node, keep_last: bool) -> tuple[Column, Column]:
    """(score, confidence) of the leaf reached from ``node``.

    Where no child applies there is no prediction, or with ``keep_last`` the node's own."""
    kids = _children(node, "Node")
    dist = _children(node, "ScoreDistribution")
    score = node.get("score")
    total = sum(float(d.get("recordCount", "0")) for d in dist)
    conf = None
    if score is not None and total > 0:
        conf = sum(float(d.get("recordCount", "0")) for d in dist if d.get("value") == score) / total
    own_score = F.lit(score).cast("string") if score is not None else F.lit(None).cast("string")
    own_conf = F.lit(conf).cast("double") if conf is not None else F.lit(None).cast("double")
    if not kids:
        return own_score, own_conf
    s_expr, c_expr = None, None
    for k in kids:
        preds = [c for c in k if _local(c.tag) in ("True", "False", "SimplePredicate", "CompoundPredicate")]
        if len(preds) != 1:
            raise ValueError("each tree node needs one predicate")
        p = _predicate(preds[0])
        ks, kc = _node_expr(k, keep_last)
        s_expr = F.when(p, ks) if s_expr is None else s_expr.when(p, ks)
        c_expr = F.when(p, kc) if c_expr is None else c_expr.when(p, kc)
    return (s_expr.otherwise(own_score), c_expr.otherwise(own_conf)) if keep_last else (s_expr, c_expr)


def parse_pmml_tree(text: str):
    """The root node of a PMML TreeModel with simple or and/or predicates."""
    root = ET.fromstring(text)
    models = [c for c in root if _local(c.tag).endswith("Model")]
    if len(models) != 1 or _local(models[0].tag) != "TreeModel":
        raise ValueError("not a tree model")
    nodes = _children(models[0], "Node")
    if len(nodes) != 1:
        raise ValueError("a tree model has one root node")
    if models[0].get("missingValueStrategy", "none") != "none":
        raise ValueError("only models without a strategy for missing values are supported")
    nodes[0].set("keepLast", str(models[0].get("noTrueChildStrategy") == "returnLastPrediction"))
    return nodes[0]


def score_tree(df: DataFrame, root_node) -> DataFrame:
    """Add ``predicted`` (the leaf score as text) and ``confidence`` (its share of the leaf's
    records, when the model gives a distribution)."""
    s, c = _node_expr(root_node, root_node.get("keepLast") == "True")
    return df.withColumn("predicted", s).withColumn("confidence", c)
