"""Reference DuckDB SQL for the release serving job. Tests compare job output against this query."""

from shelfcast.plans.forecasts_sql import BATCH_FORECAST
from shelfcast.plans.scoring_sql import BLENDED_SCORES

BLEND_AND_FORECAST = f"""
SELECT id, date, 'valid2' AS kind, NULL::BIGINT AS model_id, predicted, NULL::INT AS units FROM ({BLENDED_SCORES})
UNION ALL
SELECT id, date, 'forecast', model_id, forecast, units FROM ({BATCH_FORECAST})"""
