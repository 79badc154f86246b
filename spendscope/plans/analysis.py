"""Analyses behind budget decisions: tests, forecasts, attributions, overlaps and losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import attribution, slices
from spendscope.operators.alerts import unusual_days
from spendscope.operators.click_effects import click_effects
from spendscope.operators.conform import TEXT_COLUMNS, conform, spellings
from spendscope.operators.forecast import revenue_forecast as forecast_of
from spendscope.operators.scorecards import apply_slicers, level_scorecard
from spendscope.operators.significance import creative_tests
from spendscope.plans.reports import BASE_YEAR, COMPARE_YEAR, Dataset
from spendscope.plans.sql_parts import BASE, FANOUT, KPIS, SEGMENTS, SUMS, roi_sql
from spendscope.plans.storage import Publication, fresh_dir, store_dataset
from spendscope.sources.tables import AdTables


def creative_test_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the best copy and call to action of each creative type really beat the others."""
    return creative_tests(Dataset(spark, tables_dir).hierarchy_rows())


def click_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What platform, objective, targeting, creative type, copy and call to action each add to click-through."""
    return click_effects(Dataset(spark, tables_dir).hierarchy_rows())


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's daily revenue for the next four weeks, and a backtest on the last four."""
    return forecast_of(Dataset(spark, tables_dir).hierarchy_rows())


def roi_change_attribution(spark: SparkSession, tables_dir: str, base_year: int = BASE_YEAR, year: int = COMPARE_YEAR) -> DataFrame:
    """The change in overall ROI between two years, split by campaign into mix and performance."""
    return attribution.roi_change_effects(Dataset(spark, tables_dir).hierarchy_rows(), base_year, year)


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads and spend that each pair of audience segments shares."""
    ds = Dataset(spark, tables_dir)
    return attribution.segment_overlap(ds.joiner, ds.current)


def marginal_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one more dollar earns on each channel, next to the average return."""
    return attribution.marginal_returns(Dataset(spark, tables_dir).hierarchy_rows())


def performance_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which spend, click-through or ROI of a channel or campaign leaves its recent range."""
    return unusual_days(Dataset(spark, tables_dir).hierarchy_rows())


def page_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All report pages under every single slicer value, stored as the dataset ``page_slices``."""
    ds = Dataset(spark, tables_dir)
    return store_dataset(slices.page_slices(ds.segment_rows(), ds.creative_rows()), "page_slices")


def sliced_page(
    spark: SparkSession, tables_dir: str, levels: list[str], slicers: dict | None = None, date_range: tuple | None = None
) -> DataFrame:
    """A report page by ``levels`` under any mix of the slicers in ``slices.SLICERS``.

    ``slicers`` maps columns to allowed values. Levels of the campaign and of the creative page
    count different rows, so a page takes its levels from one of them.
    """
    ds = Dataset(spark, tables_dir)
    for page, rows in ((slices.CAMPAIGN_LEVELS, ds.segment_rows), (slices.CREATIVE_LEVELS, ds.creative_rows)):
        if levels and set(levels) <= set(page):
            return level_scorecard(apply_slicers(rows(), slicers, date_range), levels, weight="weight")
    raise ValueError(f"no report page has the levels {levels}")


def loss_making_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of slicer values that lose money although no wider one does."""
    return slices.losing_slices(Dataset(spark, tables_dir).segment_rows())


def conform_dimensions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the six tables with text columns in one spelling per member; return all spellings.

    The source tables stay as they are. The copies and the list of spellings become visible
    together, as one committed version in ``out_dir`` (a fresh folder if not given).
    """
    pub = Publication(spark, out_dir or fresh_dir(spark, "conform_dimensions"))
    version = pub.begin()
    tables = AdTables(spark, tables_dir)
    found = spellings({name: tables[name] for name in TEXT_COLUMNS})
    path = pub.dataset_path(version, "spellings")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    for name, columns in TEXT_COLUMNS.items():
        conform(tables[name], columns, found).write.parquet(pub.dataset_path(version, f"{name}.parquet"))
    pub.commit(version, "conformed text")
    return found


# -- SQL stating what each query returns ----------------------------------------

CREATIVE_TEST_SIGNIFICANCE_SQL = f"""{BASE},
a AS (SELECT attribute, creative_type, member, ad_id, SUM(clicks)::DOUBLE AS c, SUM(impressions)::DOUBLE AS i
      FROM (SELECT 'copy_variant' AS attribute, creative_type, copy_variant AS member, ad_id, clicks, impressions FROM h
            UNION ALL SELECT 'call_to_action', creative_type, call_to_action, ad_id, clicks, impressions FROM h) GROUP BY ALL),
r AS (SELECT attribute, creative_type, member, SUM(c) / NULLIF(SUM(i), 0) AS r, SUM(i) AS si,
             COUNT(*) FILTER (WHERE i > 0) AS n FROM a GROUP BY ALL),
e AS (SELECT r.*, CASE WHEN n >= 2 THEN 100 * sqrt(n / (n - 1) * (
                 SELECT SUM((c - r.r * i) ** 2) FROM a WHERE a.attribute = r.attribute
                 AND a.creative_type IS NOT DISTINCT FROM r.creative_type AND a.member IS NOT DISTINCT FROM r.member)) / si END AS se
      FROM r),
p AS (SELECT *, row_number() OVER w AS rn, first_value(r) OVER w AS lr, first_value(se) OVER w AS lse FROM e
      WINDOW w AS (PARTITION BY attribute, creative_type ORDER BY r DESC NULLS LAST, member NULLS LAST)),
z AS (SELECT *, CASE WHEN rn > 1 THEN 100 * (lr - r) / NULLIF(sqrt(se ** 2 + lse ** 2), 0) END AS z FROM p)
SELECT attribute, creative_type, member, n::BIGINT AS n_ads, 100 * r AS ctr, se AS std_error, z, z > 1.96 AS beaten FROM z"""


_YEAR_PARTS = ", ".join(
    f"coalesce(SUM({c}_usd) FILTER (WHERE year(date) = {y}), 0)::DOUBLE AS {c[0]}{n}"
    for n, y in (("b", BASE_YEAR), ("c", COMPARE_YEAR))
    for c in ("cost", "revenue")
)

ROI_CHANGE_ATTRIBUTION_SQL = f"""{BASE},
s AS (SELECT campaign_id, {_YEAR_PARTS} FROM h WHERE year(date) IN ({BASE_YEAR}, {COMPARE_YEAR}) GROUP BY 1),
t AS (SELECT *, NULLIF(SUM(cb) OVER (), 0) AS acb, NULLIF(SUM(cc) OVER (), 0) AS acc,
             SUM(rb) OVER () AS arb, SUM(rc) OVER () AS arc FROM s),
k AS (SELECT campaign_id, cb / acb + 0 * acc AS share_base, cc / acc + 0 * acb AS share_compare,
             {roi_sql('rb', 'cb')} AS roi_base, {roi_sql('rc', 'cc')} AS roi_compare,
             (rb - cb) / acb * 100 AS pb, (rc - cc) / acc * 100 AS pc,
             ((arb - acb) / acb * 100 + (arc - acc) / acc * 100) / 2 AS m FROM t),
e AS (SELECT *, coalesce((roi_compare - roi_base) * (share_base + share_compare) / 2, 0) + 0 * m AS perf FROM k)
SELECT campaign_id, share_base, share_compare, roi_base, roi_compare,
       pc - pb - m * (share_compare - share_base) - perf AS mix_effect, perf AS performance_effect FROM e"""


AUDIENCE_OVERLAP_SQL = f"""{BASE},{SEGMENTS},
s AS (SELECT DISTINCT ad_id, user_type, region FROM seg),
c AS (SELECT ad_id, SUM(cost_usd) AS cost FROM cur GROUP BY 1)
SELECT a.user_type AS user_type_a, a.region AS region_a, b.user_type AS user_type_b, b.region AS region_b,
       COUNT(*)::BIGINT AS shared_ads, coalesce(SUM(cost), 0)::DECIMAL(38,2) AS shared_cost
FROM s a JOIN s b ON a.ad_id = b.ad_id AND (a.user_type < b.user_type OR (a.user_type = b.user_type AND
     (a.region < b.region OR (a.region IS NULL AND b.region IS NOT NULL))))
LEFT JOIN c ON c.ad_id = a.ad_id GROUP BY ALL"""


MARGINAL_RETURNS_SQL = f"""{BASE},
w AS (SELECT channel_id, campaign_id, date_trunc('week', date) AS week, SUM(cost_usd)::DOUBLE AS c, SUM(revenue_usd)::DOUBLE AS r
      FROM h GROUP BY ALL HAVING SUM(cost_usd) > 0 AND SUM(revenue_usd) > 0),
x AS (SELECT *, CASE WHEN min(c) OVER k = max(c) OVER k THEN 0 ELSE ln(c) - AVG(ln(c)) OVER k END AS x, ln(r) - AVG(ln(r)) OVER k AS y
      FROM w WINDOW k AS (PARTITION BY channel_id, campaign_id)),
b AS (SELECT channel_id, COUNT(*) AS n, COUNT(DISTINCT campaign_id) AS m, SUM(x * y) / NULLIF(SUM(x * x), 0) AS e,
             SUM(x * x) AS xx, SUM(r) / SUM(c) AS roas FROM x GROUP BY 1),
v AS (SELECT channel_id, SUM((y - e * x) ** 2) AS left_over FROM x JOIN b USING (channel_id) GROUP BY 1)
SELECT channel_id, n::BIGINT AS n_weeks, m::BIGINT AS n_campaigns, e AS elasticity,
       CASE WHEN n - m >= 2 THEN sqrt(left_over / (n - m - 1) / NULLIF(xx, 0)) END AS std_error, roas, e * roas AS marginal_roas
FROM b JOIN v USING (channel_id)"""


PERFORMANCE_ALERTS_SQL = f"""{BASE},
m AS (SELECT 'channel' AS level, channel_id AS member_id, * FROM h UNION ALL SELECT 'campaign', campaign_id, * FROM h),
d AS (SELECT level, member_id, date, SUM(cost_usd)::DOUBLE AS cost,
             SUM(clicks)::DOUBLE / NULLIF(SUM(impressions)::DOUBLE, 0) * 100 AS ctr, {roi_sql('SUM(revenue_usd)', 'SUM(cost_usd)')} AS roi
      FROM m GROUP BY ALL),
r AS (SELECT level, member_id, min(date) AS first, (SELECT max(date) FROM d) AS last FROM d GROUP BY ALL),
g AS (SELECT level, member_id, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS date FROM r),
v AS (SELECT level, member_id, date, unnest(['cost', 'ctr', 'roi']) AS measure, unnest([coalesce(cost, 0), ctr, roi]) AS value
      FROM g LEFT JOIN d USING (level, member_id, date)),
n AS (SELECT *, list(value) OVER w AS before FROM v
      WINDOW w AS (PARTITION BY level, member_id, measure ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)),
k AS (SELECT * EXCLUDE before, list_filter(before, lambda x: x IS NOT NULL) AS b, list_median(b) AS norm FROM n),
s AS (SELECT *, (value - norm) / (1.4826 * NULLIF(list_median(list_transform(b, lambda x: abs(x - norm))), 0)) AS score FROM k WHERE len(b) >= 14)
SELECT level, member_id, date, measure, value, norm, score FROM s WHERE abs(score) > 3.5"""


PAGE_SLICES_SQL = f"""{FANOUT},
p AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{s}' AS slicer, {s} AS slicer_value, '{level}' AS level, {level} AS member, {SUMS} "
    f"FROM {source} GROUP BY ALL"
    for source, levels in (("hs", slices.CAMPAIGN_LEVELS), ("hsa", slices.CREATIVE_LEVELS))
    for level in levels
    for s in slices.SLICERS
) + f")\nSELECT *, {KPIS} FROM p"


_SLICER_LIST = ", ".join(slices.SLICERS)
_FIXED = " || ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c},' ELSE '' END" for c in slices.SLICERS)
_WIDER = " AND ".join(
    f"(NOT contains(w.slicers, '{c}') OR (contains(l.slicers, '{c}') AND w.{c} IS NOT DISTINCT FROM l.{c}))" for c in slices.SLICERS
)

LOSS_MAKING_SLICES_SQL = f"""{FANOUT},
f AS (SELECT {_SLICER_LIST}, SUM(coalesce(cost_usd, 0)) AS cost, SUM(coalesce(revenue_usd, 0)) AS revenue FROM hs GROUP BY ALL),
l AS (SELECT rtrim({_FIXED}, ',') AS slicers, {_SLICER_LIST}, SUM(cost)::DECIMAL(38,2) AS total_cost,
             SUM(revenue)::DECIMAL(38,2) AS total_revenue FROM f GROUP BY CUBE ({_SLICER_LIST}) HAVING SUM(revenue) < SUM(cost))
SELECT *, {roi_sql('total_revenue', 'total_cost')} AS roi FROM l
WHERE NOT EXISTS (SELECT 1 FROM l w WHERE w.slicers <> l.slicers AND {_WIDER})"""


_BLANKS = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

CONFORM_DIMENSIONS_SQL = "WITH v AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS n FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NOT NULL GROUP BY ALL"
    for t, columns in TEXT_COLUMNS.items()
    for c in columns
) + f"""),
t AS (SELECT *, trim(regexp_replace(value, '{_BLANKS}', ' ', 'g')) AS tidy FROM v),
s AS (SELECT column_name, lower(tidy) AS variant, tidy, SUM(n) AS n FROM t GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY column_name, variant ORDER BY n DESC, tidy) AS rn FROM s)
SELECT t.column_name, value, b.tidy AS conformed, t.n::BIGINT AS n_rows
FROM t JOIN b ON b.column_name = t.column_name AND b.variant = lower(t.tidy) AND rn = 1"""
