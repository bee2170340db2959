"""Reference DuckDB SQL for the scoring jobs, using one join per tree level. Tests compare job output against it."""

from shelfcast.plans.features_sql import (
    FEATURE_VECTOR_EXPR,
    FEATURE_NAMES,
    FEATURES_CTE,
)

_MAX_DEPTH = 10

# Leaf nodes point to themselves, so a fixed-depth traversal stays on a leaf once it reaches one.
TREES_CTE = f"""
numbered AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY model_id, tree, node) AS address FROM model_nodes),
steps AS MATERIALIZED (
    SELECT n.*, base_score, list_position({FEATURE_NAMES}, m.features[n.feature_index + 1]) AS feature,
           coalesce(l.address, n.address) AS go_left, coalesce(r.address, n.address) AS go_right
    FROM numbered n JOIN saved_models m USING (model_id)
    LEFT JOIN numbered l ON l.model_id = n.model_id AND l.tree = n.tree AND l.node = n.left_node
    LEFT JOIN numbered r ON r.model_id = n.model_id AND r.tree = n.tree AND r.node = n.right_node),
applies AS (
    SELECT id, model_id, member
    FROM sales_wide w JOIN saved_models m ON member = 0 OR (m.store_id = w.store_id AND m.cat_id = w.cat_id)),
routes AS (SELECT id, arg_max(model_id, member) AS model_id FROM applies WHERE member < 2 GROUP BY id)"""

SCORE_EXPR = "exp(any_value(base_score) + sum(leaf_value))"


def leaves_subquery(input_query: str) -> str:
    """Build a subquery of each row's leaf per tree. ``input_query`` needs ``model_id`` and the feature vector ``x``."""
    traversal_joins = " ".join(
        f"LEFT JOIN steps s{level + 1} ON s{level + 1}.address ="
        f" if(coalesce(x[s{level}.feature], 0) <= s{level}.threshold, s{level}.go_left, s{level}.go_right)"
        for level in range(_MAX_DEPTH)
    )
    return f"""(
    SELECT given.*, s0.tree, s0.base_score, s{_MAX_DEPTH}.leaf_value
    FROM ({input_query}) given JOIN steps s0 ON s0.model_id = given.model_id AND s0.node = 0 {traversal_joins})"""


def _rows(condition: str, models_table: str = "applies") -> str:
    return f"""
    SELECT m.*, date, sales, last_n - d AS age, {FEATURE_VECTOR_EXPR} AS x
    FROM features JOIN {models_table} m USING (id), extent WHERE {condition}"""


def scores(condition: str, models_table: str = "applies") -> str:
    """Build a subquery of the ``score`` for feature rows joined to ``models_table`` and filtered by ``condition``."""
    leaves_query = leaves_subquery(_rows(condition, models_table))
    return f"(SELECT id, date, sales, age, model_id, {SCORE_EXPR} AS score FROM {leaves_query} GROUP BY ALL)"


def blended_cte(days: int = 28) -> str:
    """Build the ``blended`` CTE of scores and predictions for the last ``days``, along with the CTEs it depends on."""
    return f"""{FEATURES_CTE}, {TREES_CTE},
blended AS MATERIALIZED (
    SELECT id, date, sales, age, (count(*) - 1)::INT AS members, max(score) FILTER (member = 0) AS global_score,
           avg(score) FILTER (member > 0) AS local_score,
           exp(coalesce((local_score + global_score) / 2, global_score)) - 1 AS predicted
    FROM {scores(f"age < {days}")} JOIN saved_models USING (model_id) GROUP BY id, date, sales, age)"""


GLOBAL_SCORES = f"""
WITH {FEATURES_CTE}, {TREES_CTE}
SELECT id, date, sales, score, exp(score) - 1 AS predicted FROM {scores("member = 0")}"""

FITTED_TOTALS = f"""
SELECT store_id, cat_id, dept_id, date, count(*) AS series_count, count(*) - count(sales) AS unknown_count,
       coalesce(sum(sales), 0)::BIGINT AS actual, sum(predicted) AS fitted
FROM ({GLOBAL_SCORES}) JOIN sales_wide USING (id) GROUP BY ALL"""

BLENDED_SCORES = f"WITH {blended_cte()} SELECT * EXCLUDE (age) FROM blended"

MODEL_ROUTES = """
SELECT store_id, cat_id, coalesce(listed, 0) AS series_count,
       coalesce(own, (SELECT model_id FROM saved_models WHERE member = 0)) AS model_id,
       CASE WHEN listed IS NULL THEN 'unused' WHEN own IS NULL THEN 'global' ELSE 'segment' END AS route
FROM (SELECT store_id, cat_id, count(*) AS listed FROM sales_wide GROUP BY ALL)
FULL JOIN (SELECT store_id, cat_id, model_id AS own FROM saved_models
           WHERE member = 1 AND store_id IS NOT NULL AND cat_id IS NOT NULL) USING (store_id, cat_id)"""

MODEL_DESCRIPTIONS = f"""
WITH {FEATURES_CTE}, {TREES_CTE}
SELECT model_id, store_id, cat_id, member, m.features, tree_count, node_count, leaf_count,
       coalesce(scored, 0) AS series_count, mean_score
FROM saved_models m
JOIN (SELECT model_id, count(DISTINCT tree) AS tree_count, count(*) AS node_count,
             count(*) FILTER (feature_index = -1) AS leaf_count
      FROM model_nodes GROUP BY model_id) USING (model_id)
LEFT JOIN (SELECT model_id, count(*) AS scored, avg(score) AS mean_score
           FROM {scores("age = 0")} GROUP BY model_id) USING (model_id)"""

_VALIDATION_ROWS = _rows(
    "sales >= 0 AND if(member = 2, age < 28, age BETWEEN 28 AND 55)"
)
LOSS_CURVES = f"""
WITH {FEATURES_CTE}, {TREES_CTE},
staged AS (
    SELECT model_id, tree, ln(1 + sales::DOUBLE) AS y,
           exp(base_score + sum(leaf_value) OVER (PARTITION BY model_id, id, date ORDER BY tree)) AS m
    FROM {leaves_subquery(_VALIDATION_ROWS)})
SELECT model_id, tree AS round, count(*) AS row_count, avg(y * pow(m, -0.1) / 0.1 + pow(m, 0.9) / 0.9) AS loss,
       row_number() OVER (PARTITION BY model_id ORDER BY loss, tree) = 1 AS is_best
FROM staged GROUP BY model_id, tree"""

# Each validation row appears once unchanged as the baseline, and once per model feature with that feature zeroed.
_ABLATED_ROWS = f"""
    SELECT model_id, id, date, sales, missing,
           list_transform(x, lambda value, place: if(place = zeroed, 0, value)) AS x
    FROM ({_VALIDATION_ROWS})
    JOIN (SELECT *, list_position({FEATURE_NAMES}, missing) AS zeroed
          FROM (SELECT model_id, unnest(list_append(m.features, NULL)) AS missing FROM saved_models m))
    USING (model_id)"""
FEATURE_ABLATION = f"""
WITH {FEATURES_CTE}, {TREES_CTE},
varied AS MATERIALIZED (
    SELECT *, exp(m) - 1 AS units, ln(1 + sales::DOUBLE) * pow(m, -0.1) / 0.1 + pow(m, 0.9) / 0.9 AS loss
    FROM (SELECT model_id, id, date, sales, missing, {SCORE_EXPR} AS m FROM {leaves_subquery(_ABLATED_ROWS)} GROUP BY ALL)),
tested AS (
    SELECT model_id, m.features[feature_index + 1] AS feature, count(*) AS nodes
    FROM model_nodes JOIN saved_models m USING (model_id) WHERE feature_index >= 0 GROUP BY ALL),
effects AS (
    SELECT model_id, v.missing AS feature, count(*) AS row_count, avg(whole.loss) AS loss, avg(v.loss) AS loss_without,
           avg(abs(v.units - whole.units)) AS mean_shift
    FROM varied v JOIN varied whole USING (model_id, id, date)
    WHERE v.missing IS NOT NULL AND whole.missing IS NULL GROUP BY model_id, v.missing)
SELECT model_id, feature, coalesce(nodes, 0) AS splits, row_count, loss, loss_without, mean_shift
FROM effects LEFT JOIN tested USING (model_id, feature)"""
