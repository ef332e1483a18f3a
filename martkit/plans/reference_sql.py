"""Reference SQL (DuckDB dialect) stating what each job returns, used by the
test suite to check the Spark jobs.  The staging tables are registered as views
under their own names.  The SQL follows the job definitions directly (row by
row, with correlated lookups) rather than the Spark plans, so a shared mistake
is unlikely.  Every rounded figure is an exact integer ratio rounded half up.
"""

from __future__ import annotations

from martkit.plans import rules as R

# ----------------------------------------------------------------- expressions

_US = r"^ *(\d{1,2})/(\d{1,2})/(\d{4}) +(\d{1,2}):(\d{1,2}) *([AaPp][Mm]) *$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})$"
_INT = r"^[+-]?\d+$"
_DEC = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def fold(x):
    return f"strip_accents(upper({x}))"


def tr(x):
    return f"trim({x}, ' ')"


def us_ts(x, day_first=False):
    def g(i):
        return f"regexp_extract({x}, '{_US}', {i})"
    m, d = (g(2), g(1)) if day_first else (g(1), g(2))
    h = f"TRY_CAST({g(4)} AS INTEGER)"
    return (f"(CASE WHEN regexp_matches({x}, '{_US}') AND {h} BETWEEN 1 AND 12 THEN "
            f"try(make_timestamp(TRY_CAST({g(3)} AS BIGINT), TRY_CAST({m} AS BIGINT), TRY_CAST({d} AS BIGINT), "
            f"{h} % 12 + CASE WHEN upper({g(6)}) = 'PM' THEN 12 ELSE 0 END, "
            f"TRY_CAST({g(5)} AS BIGINT), 0)) END)")


def iso_date(x):
    t = tr(x)
    return f"(CASE WHEN regexp_matches({t}, '{_ISO}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"


def int_(x):
    t = tr(x)
    return f"(CASE WHEN regexp_matches({t}, '{_INT}') THEN try_cast({t} AS INTEGER) END)"


def grouped_int(x):
    return int_(f"replace({tr(x)}, '.', '')")


def money_text(x):
    return f"replace(replace({x}, 'R$', ''), ' ', '')"


def money(x):
    s = money_text(x)
    t = f"(CASE WHEN contains({s}, ',') THEN replace(replace({s}, '.', ''), ',', '.') ELSE {s} END)"
    return (f"(CASE WHEN {s} NOT IN ('', '-') AND regexp_matches({t}, '{_DEC}') THEN "
            f"try_cast({t} AS DECIMAL(15,2)) END)")


def weight(x):
    t = tr(x)
    return f"(CASE WHEN regexp_matches({t}, '{_DEC}') THEN try_cast({t} AS DECIMAL(6,4)) END)"


def discount(x):
    f = fold(tr(x))
    (yes, ys), (no, ns) = R.DISCOUNT_SETS
    return (f"(CASE WHEN {f} IN ({', '.join(map(_q, ys))}) THEN {_q(yes)} "
            f"WHEN {f} IN ({', '.join(map(_q, ns))}) THEN {_q(no)} ELSE {_q(R.UNKNOWN)} END)")


def channel(x):
    f = fold(tr(x))
    whens = " ".join(f"WHEN contains({f}, {_q(k)}) THEN {_q(v)}" for k, v in R.CHANNEL_RULES)
    return f"(CASE {whens} ELSE {_q(R.UNKNOWN)} END)"


def category_label(f, pos):
    whens = " ".join(f"WHEN contains({f}, {_q(k)}) THEN {_q(v[pos])}" for k, *v in R.CATEGORY_RULES)
    return f"(CASE {whens} ELSE {_q(R.UNKNOWN)} END)"


def clean(x):
    return f"nullif(trim(regexp_replace(replace({fold(x)}, '/SC', ''), ' +', ' ', 'g'), ' '), '')"


def size_band(x):
    return (f"(CASE WHEN {x} < 150 THEN 'Pequena' WHEN {x} <= 400 THEN 'Media' "
            f"WHEN {x} > 400 THEN 'Grande' ELSE 'Nao Informado' END)")


def dkey(d):
    return f"(CASE WHEN {d} IS NULL THEN -1 ELSE year({d})*10000+month({d})*100+day({d}) END)"


def H(x):
    return f"CAST({x} AS HUGEINT)"


def rr(n, d):
    """n / d rounded half up to 2 places as DOUBLE; n and d integer-valued."""
    n, d = H(n), H(d)
    return (f"(CASE WHEN {d} <> 0 THEN CAST(sign({n})*sign({d})*((200*abs({n})+abs({d}))"
            f"//(2*abs({d}))) AS DOUBLE)/100 END)")


def cents(x):
    return f"CAST(({x})*100 AS HUGEINT)"


def micro(x):
    return f"CAST(({x})*1000000 AS HUGEINT)"


def money_out(x):
    return f"CAST(round({x}, 2) AS DOUBLE)"


# ----------------------------------------------------------------- the star

_MONTHS = "[" + ", ".join(map(_q, R.MONTH_NAMES)) + "]"
_WEEKDAYS = "[" + ", ".join(map(_q, R.WEEKDAY_NAMES)) + "]"

LINES = f"""
l0 AS (
  SELECT trim(order_number, ' ') AS order_number,
         {us_ts('ordered_at')} AS ordered_at,
         CAST({us_ts('erp_at')} AS DATE) AS erp_day,
         {iso_date('picked_on')} AS picked, {iso_date('invoiced_on')} AS invoiced,
         {iso_date('dispatched_on')} AS dispatched, {iso_date('delivered_on')} AS delivered,
         store_name, store_code, {clean('store_name')} AS pre_name,
         category, {fold('category')} AS cat_fold,
         {discount('discount')} AS discount, {channel('channel')} AS channel,
         {int_('item_count')} AS item_count, {money('net_amount')} AS net_amount,
         {money_text('net_amount')} AS amount_text
  FROM stg_orders),
lines AS (
  SELECT *, {dkey('CAST(ordered_at AS DATE)')} AS order_date_key,
         {dkey('delivered')} AS delivery_date_key,
         date_diff('day', erp_day, picked) AS days_to_pick,
         date_diff('day', picked, invoiced) AS days_to_invoice,
         date_diff('day', invoiced, dispatched) AS days_to_dispatch,
         date_diff('day', dispatched, delivered) AS days_to_deliver,
         date_diff('day', erp_day, delivered) AS days_total
  FROM l0)"""

STORE_DIM = f"""
store_first AS (
  SELECT DISTINCT ON (trim(store_code, ' ')) trim(store_code, ' ') AS code, *
  FROM stg_stores
  ORDER BY trim(store_code, ' '), store_code NULLS FIRST, store_name NULLS FIRST, city NULLS FIRST,
           state NULLS FIRST, region NULLS FIRST, population NULLS FIRST, floor_area NULLS FIRST,
           tier NULLS FIRST, format NULLS FIRST, depot_code NULLS FIRST, updated_on NULLS FIRST),
store_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS store_key, code AS store_code,
         {clean('store_name')} AS match_key, trim(store_name, ' ') AS store_name,
         trim(city, ' ') AS city, trim(state, ' ') AS state, trim(region, ' ') AS region,
         {grouped_int('population')} AS population, {int_('floor_area')} AS floor_area,
         {size_band(int_('floor_area'))} AS size_band, trim(tier, ' ') AS tier,
         trim(format, ' ') AS format
  FROM store_first
  UNION ALL
  SELECT -1, 'N/I', 'NAO INFORMADO', 'Nao Informado', 'Nao Informado', 'N/I', 'Nao Informado',
         NULL, NULL, 'Nao Informado', 'Nao Informado', 'Nao Informado')"""

CATEGORY_DIM = f"""
cat_spell AS (
  SELECT {fold('category')} AS f, min(category) AS raw_category
  FROM stg_orders WHERE category IS NOT NULL GROUP BY 1),
cat_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY f) AS BIGINT) AS category_key, raw_category,
         {category_label('f', 0)} AS category_name, {category_label('f', 1)} AS category_group, f
  FROM cat_spell
  UNION ALL SELECT -1, 'N/I', 'Nao Informado', 'Nao Informado', NULL)"""

AREA_DIM = f"""
area_lines AS (
  SELECT trim(area_code, ' ') AS code, max(trim(area_name, ' ')) AS area_name,
         max(trim(division, ' ')) AS division, max({grouped_int('households')}) AS households
  FROM stg_store_areas GROUP BY 1),
area_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS area_key, code AS area_code,
         area_name, division, households FROM area_lines
  UNION ALL SELECT -1, 'N/I', 'Nao Informado', 'Nao Informado', NULL),
bridge AS (
  SELECT trim(s.store_code, ' ') AS store_code, a.area_key, max({weight('s.weight')}) AS weight
  FROM stg_store_areas s JOIN area_dim a ON a.area_key <> -1 AND a.area_code = trim(s.area_code, ' ')
  GROUP BY 1, 2)"""

FACT = """
fact AS (
  SELECT l.*,
         coalesce((SELECT min(s.store_key) FROM store_dim s
                   WHERE s.store_key <> -1 AND s.match_key = coalesce(a.canonical_name, l.pre_name)), -1)
           AS store_key,
         coalesce(c.category_key, -1) AS category_key
  FROM lines l
  LEFT JOIN store_aliases a ON a.alias_name = l.pre_name
  LEFT JOIN cat_dim c ON c.category_key <> -1 AND c.f = l.cat_fold)"""

DATE_DIM = f"""
bounds AS (
  SELECT least(min(CAST(ordered_at AS DATE)), min(delivered)) AS lo,
         greatest(max(CAST(ordered_at AS DATE)), max(delivered)) AS hi FROM lines),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds
         WHERE lo IS NOT NULL),
date_dim AS (
  SELECT CAST(year(d)*10000+month(d)*100+day(d) AS INTEGER) AS date_key, d AS date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(day(d) AS INTEGER) AS day, strftime(d, '%Y-%m') AS year_month,
         {_MONTHS}[month(d)] AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
         {_WEEKDAYS}[isodow(d)] AS weekday_name,
         CASE WHEN isodow(d) >= 6 THEN 'Sim' ELSE 'Nao' END AS is_weekend
  FROM days
  UNION ALL SELECT -1, NULL, NULL, NULL, NULL, 'N/I', 'Nao Informado', NULL, 'Nao Informado', 'N/I')"""

STAR = "WITH " + ",".join([LINES, STORE_DIM, CATEGORY_DIM, AREA_DIM, FACT, DATE_DIM]) + "\n"

_LAGS = list(R.LAGS)


def _avg(lag, alias=None):
    return f"{rr(f'sum({lag})', f'count({lag})')} AS {alias or 'avg_' + lag}"


# ----------------------------------------------------------------- line jobs

ORDER_MEASURES = STAR + "SELECT order_number, item_count, net_amount FROM lines"

MILESTONE_LAGS = STAR + ("SELECT order_number, days_to_pick, days_to_invoice, days_to_dispatch, "
                         "days_to_deliver, days_total FROM lines")

# Which line gets which order_key is left open, so this reference numbers lines
# in scan order; the tests compare the fact without the key (STREAM_ORDER_FACT).
ORDER_FACT = STAR + """SELECT CAST(row_number() OVER () AS BIGINT) AS order_key, order_number,
  CAST(order_date_key AS INTEGER) AS order_date_key, CAST(delivery_date_key AS INTEGER) AS delivery_date_key,
  CAST(store_key AS BIGINT) AS store_key, CAST(category_key AS BIGINT) AS category_key, discount, channel,
  ordered_at, item_count, net_amount, days_to_pick, days_to_invoice, days_to_dispatch, days_to_deliver,
  days_total FROM fact"""

DATE_DIMENSION = STAR + "SELECT * FROM date_dim"
STORE_DIMENSION = STAR + "SELECT * FROM store_dim"
CATEGORY_DIMENSION = STAR + "SELECT category_key, raw_category, category_name, category_group FROM cat_dim"
AREA_DIMENSION = STAR + "SELECT * FROM area_dim"
STORE_AREA_BRIDGE = STAR + "SELECT store_code, area_key, weight FROM bridge"

# ----------------------------------------------------------------- reports

LEAD_TIME_OVERALL = STAR + f"""SELECT 'REDE' AS segment, CAST(count(*) AS BIGINT) AS orders,
  {', '.join(_avg(x) for x in _LAGS)} FROM fact"""

LEAD_TIME_BY_SIZE_BAND = STAR + f"""SELECT s.size_band, CAST(count(*) AS BIGINT) AS orders,
  {', '.join(_avg(x) for x in _LAGS)}
  FROM fact f JOIN store_dim s ON s.store_key = f.store_key GROUP BY s.size_band
  ORDER BY avg_days_total DESC NULLS LAST, s.size_band"""

LEAD_TIME_POPULATIONS = STAR + " UNION ALL ".join(
    f"SELECT '{x}' AS lag, CAST(count({x}) AS BIGINT) AS measured, "
    f"{rr(f'100*count({x})', 'count(*)')} AS pct_measured, "
    f"CAST(count(*) FILTER (WHERE {x} < 0) AS BIGINT) AS negative FROM fact" for x in _LAGS)

REVENUE_BY_CATEGORY = STAR + f"""SELECT c.category_name, c.category_group,
  CAST(count(*) AS BIGINT) AS orders, CAST(sum(f.item_count) AS BIGINT) AS items,
  {money_out('sum(f.net_amount)')} AS revenue,
  {rr(f"100*{cents('sum(f.net_amount)')}", cents('(SELECT sum(net_amount) FROM fact)'))} AS pct_of_total
  FROM fact f JOIN cat_dim c ON c.category_key = f.category_key
  GROUP BY c.category_name, c.category_group ORDER BY sum(f.net_amount) DESC NULLS LAST"""

REVENUE_BY_SIZE_CATEGORY = STAR + f"""SELECT s.size_band, c.category_name,
  {money_out('sum(f.net_amount)')} AS revenue
  FROM fact f JOIN store_dim s ON s.store_key = f.store_key JOIN cat_dim c ON c.category_key = f.category_key
  GROUP BY s.size_band, c.category_name ORDER BY s.size_band, sum(f.net_amount) DESC NULLS LAST"""

CATEGORY_RANK_BY_SIZE = STAR + f"""SELECT size_band, category_name, {money_out('rev')} AS revenue,
  CAST(rank() OVER (PARTITION BY size_band ORDER BY rev DESC NULLS LAST) AS INTEGER) AS rank,
  rank() OVER (PARTITION BY size_band ORDER BY rev DESC NULLS LAST) = 1 AS is_leader
  FROM (SELECT s.size_band, c.category_name, sum(f.net_amount) AS rev
        FROM fact f JOIN store_dim s ON s.store_key = f.store_key
        JOIN cat_dim c ON c.category_key = f.category_key GROUP BY 1, 2)"""

_TOT_REV = "(SELECT sum(net_amount) FROM fact)"
_TOT_ROWS = "(SELECT count(*) FROM fact)"

CATEGORY_ROLLUP = STAR + f"""SELECT CASE grouping(c.category_group, c.category_name)
    WHEN 0 THEN 'category' WHEN 1 THEN 'group' ELSE 'total' END AS level,
  c.category_group, c.category_name, CAST(count(*) AS BIGINT) AS orders,
  {money_out('sum(f.net_amount)')} AS revenue,
  {rr('100*count(*)', _TOT_ROWS)} AS pct_orders,
  {rr(f"100*{cents('sum(f.net_amount)')}", cents(_TOT_REV))} AS pct_revenue
  FROM fact f JOIN cat_dim c ON c.category_key = f.category_key
  GROUP BY ROLLUP (c.category_group, c.category_name)"""

_CH = """(SELECT channel, count(*) AS orders, sum(net_amount) AS revenue,
      count(*) FILTER (WHERE discount = 'Sim') AS discounted_orders,
      sum(net_amount) FILTER (WHERE discount = 'Sim') AS sy, count(net_amount) FILTER (WHERE discount = 'Sim') AS ny,
      sum(net_amount) FILTER (WHERE discount = 'Nao') AS sn, count(net_amount) FILTER (WHERE discount = 'Nao') AS nn
    FROM fact GROUP BY channel)"""

DISCOUNT_EFFECT_BY_CHANNEL = STAR + f"""SELECT channel, CAST(orders AS BIGINT) AS orders,
  {money_out('revenue')} AS revenue,
  {rr(f"100*{cents('revenue')}", cents(_TOT_REV))} AS pct_of_revenue,
  CAST(discounted_orders AS BIGINT) AS discounted_orders,
  {rr(cents('sy'), '100*ny')} AS avg_ticket_discounted,
  {rr(cents('sn'), '100*nn')} AS avg_ticket_full,
  CASE WHEN ny > 0 AND nn > 0 THEN {rr(f"{cents('sy')}*nn - {cents('sn')}*ny", '100*ny*nn')} END
    AS ticket_difference
  FROM {_CH} ORDER BY revenue DESC NULLS LAST"""

CHANNEL_COMPARISON = STAR + f"""SELECT channel,
  CASE WHEN channel IN ('App', 'Site') THEN 'Digital' ELSE channel END AS channel_group,
  CASE WHEN ny > 0 AND nn > 0 THEN {rr(f"{cents('sy')}*nn", f"{cents('sn')}*ny")} END AS ticket_ratio,
  {rr(f"100*{cents('revenue')}", cents(_TOT_REV))} AS pct_of_revenue,
  {rr(f"100*{cents('sum(revenue) OVER (PARTITION BY CASE WHEN channel IN (' + "'App', 'Site'" + ') THEN ' + "'Digital'" + ' ELSE channel END)')}", cents(_TOT_REV))}
    AS group_pct_of_revenue
  FROM {_CH}"""

# Line-level contributions of register stores through the bridge.
_CONTRIB = """(SELECT f.store_key, s.store_code, b.area_key, b.weight, f.net_amount,
      f.net_amount * b.weight AS contribution
    FROM fact f JOIN store_dim s ON s.store_key = f.store_key AND s.store_key <> -1
    JOIN bridge b ON b.store_code = s.store_code)"""

ALLOCATED_REVENUE_BY_AREA = STAR + f"""SELECT a.area_key, a.area_name, a.division, a.households,
  {rr(micro('sum(x.contribution)'), 1000000)} AS allocated_revenue,
  {rr(f"100*{micro('sum(x.contribution)')}", micro(_TOT_REV))} AS pct_of_total,
  {rr(micro('sum(x.contribution)'), 'CAST(a.households AS HUGEINT)*1000000')} AS revenue_per_household
  FROM {_CONTRIB} x JOIN area_dim a ON a.area_key = x.area_key
  GROUP BY a.area_key, a.area_name, a.division, a.households
  ORDER BY sum(x.contribution) DESC NULLS LAST"""

ALLOCATED_REVENUE_ROLLUP = STAR + f"""SELECT CASE grouping(a.division, a.area_code)
    WHEN 0 THEN 'area' WHEN 1 THEN 'division' ELSE 'total' END AS level,
  a.division, a.area_code,
  {rr(micro('sum(x.contribution)'), 1000000)} AS allocated_revenue,
  {rr(f"100*{micro('sum(x.contribution)')}", micro(_TOT_REV))} AS pct_of_total
  FROM {_CONTRIB} x JOIN area_dim a ON a.area_key = x.area_key
  GROUP BY ROLLUP (a.division, a.area_code)"""

AREA_STORE_CONTRIBUTIONS = STAR + f"""SELECT a.area_code, st.store_code, a.area_name, st.weight,
  {money_out('st.rev')} AS store_revenue,
  {rr(micro('st.rev * st.weight'), 1000000)} AS allocated_revenue,
  {rr(f"100*{micro('st.rev * st.weight')}", micro('ar.alloc'))} AS pct_of_area
  FROM (SELECT x.store_code, x.area_key, max(x.weight) AS weight, sum(x.net_amount) AS rev
        FROM {_CONTRIB} x GROUP BY 1, 2) st
  JOIN (SELECT area_key, sum(contribution) AS alloc FROM {_CONTRIB} GROUP BY 1) ar ON ar.area_key = st.area_key
  JOIN area_dim a ON a.area_key = st.area_key"""

MARKET_GAP = STAR + f"""SELECT area_code, area_name,
  {rr(micro('A'), 1000000)} AS allocated_revenue,
  {rr(f"100*{micro('A')}", micro('T'))} AS pct_revenue,
  {rr('100*CAST(households AS HUGEINT)', 'Hs')} AS pct_households,
  {rr(micro('A'), 'CAST(households AS HUGEINT)*1000000')} AS revenue_per_household,
  CASE WHEN households IS NOT NULL THEN {rr(cents('T'), '100*Hs')} END AS network_per_household,
  CASE WHEN households IS NOT NULL THEN {rr(f"100*(CAST(households AS HUGEINT)*{micro('T')} - {micro('A')}*Hs)", f"Hs*{micro('T')}")} END AS gap,
  CASE WHEN households IS NOT NULL AND Hs*T <> 0 THEN CAST(rank() OVER (
      ORDER BY CASE WHEN households IS NOT NULL AND Hs*T <> 0
               THEN (CAST(households AS HUGEINT)*{micro('T')} - {micro('A')}*Hs) * sign(Hs*T) END DESC NULLS LAST) AS INTEGER) END
    AS gap_rank
  FROM (SELECT a.area_code, a.area_name, a.households,
          CASE WHEN EXISTS (SELECT 1 FROM {_CONTRIB} y WHERE y.area_key = a.area_key)
               THEN (SELECT sum(contribution) FROM {_CONTRIB} y WHERE y.area_key = a.area_key) ELSE 0 END AS A,
          {_TOT_REV} AS T,
          CAST(sum(a.households) OVER () AS HUGEINT) AS Hs
        FROM area_dim a WHERE a.area_key <> -1)"""

BRIDGE_COVERAGE = STAR + """SELECT a.area_code, a.area_name,
  CAST(count(DISTINCT b.store_code) AS BIGINT) AS stores_serving,
  max(b.weight) AS max_weight, coalesce(max(b.weight) > 0.5, false) AS has_dedicated_store
  FROM area_dim a LEFT JOIN bridge b ON b.area_key = a.area_key
  WHERE a.area_key <> -1 GROUP BY a.area_code, a.area_name"""

_PEN = """(SELECT s.store_code, s.store_name, s.city, s.size_band, s.population,
      sum(f.item_count) AS items, sum(f.net_amount) AS rev,
      sum(f.days_total) AS st, count(f.days_total) AS nt
    FROM fact f JOIN store_dim s ON s.store_key = f.store_key
    WHERE f.store_key <> -1 GROUP BY 1, 2, 3, 4, 5)"""

STORE_PENETRATION = STAR + f"""SELECT store_code, store_name, city, size_band, population,
  CAST(items AS BIGINT) AS items_sold, {rr('1000*items', 'population')} AS items_per_1000,
  {money_out('rev')} AS revenue, {rr('st', 'nt')} AS avg_days_total
  FROM {_PEN} ORDER BY items_per_1000 ASC NULLS LAST, store_code"""

PENETRATION_EXTREMES = STAR + f"""SELECT * FROM (
  SELECT 'low' AS "end", CAST(row_number() OVER (ORDER BY items*1.0/population, store_code) AS INTEGER) AS position,
    store_code, store_name, city, size_band, population, CAST(items AS BIGINT) AS items_sold,
    {rr('1000*items', 'population')} AS items_per_1000, {rr('st', 'nt')} AS avg_days_total
  FROM {_PEN} WHERE items IS NOT NULL AND population IS NOT NULL AND population <> 0
  UNION ALL
  SELECT 'high', CAST(row_number() OVER (ORDER BY items*1.0/population DESC, store_code) AS INTEGER),
    store_code, store_name, city, size_band, population, CAST(items AS BIGINT),
    {rr('1000*items', 'population')}, {rr('st', 'nt')}
  FROM {_PEN} WHERE items IS NOT NULL AND population IS NOT NULL AND population <> 0)
  WHERE ("end" = 'low' AND position <= 6) OR ("end" = 'high' AND position <= 5)"""

REVENUE_BY_TIER = STAR + f"""SELECT s.tier, CAST(count(DISTINCT s.store_code) AS BIGINT) AS stores,
  CAST(count(*) AS BIGINT) AS orders, {money_out('sum(f.net_amount)')} AS revenue,
  {rr(f"100*{cents('sum(f.net_amount)')}", cents(_TOT_REV))} AS pct_of_total
  FROM fact f JOIN store_dim s ON s.store_key = f.store_key GROUP BY s.tier
  ORDER BY sum(f.net_amount) DESC NULLS LAST"""

_COMPLETENESS = (("no_store", "store_key = -1"), ("open_delivery", "delivery_date_key = -1"),
                 ("no_item_count", "item_count IS NULL"), ("no_net_amount", "net_amount IS NULL"),
                 ("no_channel", "channel = 'Nao Informado'"),
                 ("no_discount_flag", "discount = 'Nao Informado'"))

COMPLETENESS_REPORT = STAR + " UNION ALL ".join(
    f"SELECT '{item}' AS item, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS orders, "
    f"{rr(f'100*count(*) FILTER (WHERE {cond})', 'count(*)')} AS pct FROM fact"
    for item, cond in _COMPLETENESS)

NETWORK_TOTALS = STAR + f"""SELECT CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(item_count) AS BIGINT) AS items, CAST(sum(net_amount) AS DECIMAL(38,2)) AS revenue,
  CAST(count(*) FILTER (WHERE delivery_date_key <> -1) AS BIGINT) AS delivered_orders,
  CAST(count(*) FILTER (WHERE delivery_date_key = -1) AS BIGINT) AS open_orders,
  CAST(count(DISTINCT store_key) FILTER (WHERE store_key <> -1) AS BIGINT) AS stores_with_orders,
  {rr(cents('sum(net_amount)'), '100*count(net_amount)')} AS avg_ticket
  FROM fact"""

REVENUE_BY_MONTH = STAR + f"""SELECT d.year_month, CAST(count(*) AS BIGINT) AS orders,
  {money_out('sum(f.net_amount)')} AS revenue,
  {rr(cents('sum(f.net_amount)'), '100*count(f.net_amount)')} AS avg_ticket,
  CAST(count(*) FILTER (WHERE f.discount = 'Sim') AS BIGINT) AS discounted_orders
  FROM fact f JOIN date_dim d ON d.date_key = f.order_date_key GROUP BY d.year_month
  ORDER BY d.year_month"""

DELIVERIES_BY_MONTH = STAR + f"""SELECT d.year_month, CAST(count(*) AS BIGINT) AS delivered_orders,
  {_avg('f.days_total', 'avg_days_total')}, {_avg('f.days_to_deliver', 'avg_days_to_deliver')}
  FROM fact f JOIN date_dim d ON d.date_key = f.delivery_date_key
  WHERE f.delivery_date_key <> -1 GROUP BY d.year_month ORDER BY d.year_month"""

ORDERS_BY_WEEKDAY = STAR + f"""SELECT d.weekday_name, d.is_weekend, CAST(count(*) AS BIGINT) AS orders,
  {money_out('sum(f.net_amount)')} AS revenue,
  {rr('100*count(*)', _TOT_ROWS)} AS pct_orders,
  {rr(cents('sum(f.net_amount)'), '100*count(f.net_amount)')} AS avg_ticket
  FROM fact f JOIN date_dim d ON d.date_key = f.order_date_key GROUP BY d.weekday_name, d.is_weekend"""

OPEN_ORDERS_BY_STAGE = STAR + f"""SELECT size_band, last_stage, CAST(count(*) AS BIGINT) AS orders,
  {rr('100*count(*)', 'max(band_rows)')} AS pct_of_band
  FROM (SELECT s.size_band, f.delivery_date_key,
          CASE WHEN f.dispatched IS NOT NULL THEN 'dispatched' WHEN f.invoiced IS NOT NULL THEN 'invoiced'
               WHEN f.picked IS NOT NULL THEN 'picked' ELSE 'none' END AS last_stage,
          count(*) OVER (PARTITION BY s.size_band) AS band_rows
        FROM fact f JOIN store_dim s ON s.store_key = f.store_key)
  WHERE delivery_date_key = -1 GROUP BY size_band, last_stage"""

LEAD_TIME_PERCENTILES = STAR + """SELECT segment, CAST(count(days_total) AS BIGINT) AS delivered,
  CAST(min(days_total) FILTER (WHERE pos >= ceil(0.5 * n)) AS INTEGER) AS p50_days_total,
  CAST(min(days_total) FILTER (WHERE pos >= ceil(0.9 * n)) AS INTEGER) AS p90_days_total
  FROM (SELECT segment, days_total,
          row_number() OVER (PARTITION BY segment ORDER BY days_total NULLS LAST) AS pos,
          count(days_total) OVER (PARTITION BY segment) AS n
        FROM (SELECT 'REDE' AS segment, days_total FROM fact
              UNION ALL
              SELECT s.size_band, f.days_total FROM fact f JOIN store_dim s ON s.store_key = f.store_key))
  GROUP BY segment"""


def _bottleneck(source: str, segment: str, group: str) -> str:
    stages = [(name, lag) for name, lag in R.STAGES]
    sums = ", ".join(f"sum({lag}) AS s_{name}, count({lag}) AS n_{name}" for name, lag in stages)
    # Compare exact means by cross multiplication, earlier stage winning ties.
    pick = "CASE"
    for i, (name, _) in enumerate(stages):
        conds = [f"n_{name} > 0"]
        for j, (other, _) in enumerate(stages):
            if j == i:
                continue
            op = ">" if j < i else ">="
            conds.append(f"(n_{other} = 0 OR {H(f's_{name}')}*n_{other} {op} {H(f's_{other}')}*n_{name})")
        pick += f" WHEN {' AND '.join(conds)} THEN '{name}'"
    pick += " END"
    return f"""SELECT {segment} AS segment, {sums}, sum(days_total) AS s_t, count(days_total) AS n_t
      FROM {source} {group}""", pick


def _bottleneck_sql():
    net, pick = _bottleneck("fact", "'REDE'", "")
    band, _ = _bottleneck("fact f JOIN store_dim s ON s.store_key = f.store_key", "s.size_band",
                          "GROUP BY s.size_band")
    sel_s = " ".join(f"WHEN '{n}' THEN s_{n}" for n, _ in R.STAGES)
    sel_n = " ".join(f"WHEN '{n}' THEN n_{n}" for n, _ in R.STAGES)
    return STAR + f"""SELECT segment, stage, {rr('bs', 'bn')} AS avg_days, {rr('s_t', 'n_t')} AS avg_days_total,
      {rr('100*bs*n_t', 'bn*s_t')} AS pct_of_total
      FROM (SELECT *, CASE stage {sel_s} END AS bs, CASE stage {sel_n} END AS bn
            FROM (SELECT *, {pick} AS stage FROM ({net} UNION ALL {band})))
      WHERE stage IS NOT NULL"""


BOTTLENECK_STAGE = _bottleneck_sql()

# ----------------------------------------------------------------- checks

CHECK_BRIDGE_WEIGHTS = STAR + """SELECT store_code, CAST(count(*) AS BIGINT) AS areas,
  CAST(sum(weight) AS DECIMAL(16,4)) AS weight_sum, coalesce(sum(weight) = 1.0000, false) AS ok
  FROM bridge GROUP BY store_code"""

CHECK_CLASSIFICATION = STAR + """SELECT c.category_key, c.raw_category,
  CAST((SELECT count(*) FROM fact f WHERE f.category_key = c.category_key) AS BIGINT) AS orders,
  CAST((SELECT count(DISTINCT category_name) FROM cat_dim) AS BIGINT) AS distinct_names, false AS ok
  FROM cat_dim c WHERE c.category_key <> -1 AND c.category_name = 'Nao Informado'"""

CHECK_FACT_INVARIANTS = STAR + """SELECT CAST(count(*) AS BIGINT) AS rows,
  min(CAST(ordered_at AS DATE)) AS min_order_date, max(CAST(ordered_at AS DATE)) AS max_order_date,
  CAST(count(*) FILTER (WHERE order_date_key = -1) AS BIGINT) AS bad_order_dates,
  CAST(count(*) FILTER (WHERE days_to_pick < 0 OR days_to_invoice < 0 OR days_to_dispatch < 0
        OR days_to_deliver < 0 OR days_total < 0) AS BIGINT) AS negative_lag_rows,
  CAST(count(*) FILTER (WHERE delivery_date_key = -1) AS BIGINT) AS open_deliveries,
  CAST(count(*) FILTER (WHERE channel = 'WhatsApp') AS BIGINT) AS whatsapp_orders,
  count(*) FILTER (WHERE order_date_key = -1) = 0 AND count(*) FILTER (WHERE days_to_pick < 0
    OR days_to_invoice < 0 OR days_to_dispatch < 0 OR days_to_deliver < 0 OR days_total < 0) = 0 AS ok
  FROM fact"""

CHECK_FOREIGN_KEYS = STAR + " UNION ALL ".join(
    f"""SELECT '{fk}' AS foreign_key, CAST(count(*) FILTER (WHERE f.{fk} IS NULL) AS BIGINT) AS null_rows,
      CAST(count(*) FILTER (WHERE f.{fk} = -1) AS BIGINT) AS unknown_rows,
      CAST(count(*) FILTER (WHERE f.{fk} IS NOT NULL AND f.{fk} NOT IN (SELECT {key} FROM {dim})) AS BIGINT)
        AS orphan_rows,
      count(*) FILTER (WHERE f.{fk} IS NULL) = 0
        AND count(*) FILTER (WHERE f.{fk} IS NOT NULL AND f.{fk} NOT IN (SELECT {key} FROM {dim})) = 0 AS ok
      FROM fact f""" for fk, dim, key in (("order_date_key", "date_dim", "date_key"),
                                          ("delivery_date_key", "date_dim", "date_key"),
                                          ("store_key", "store_dim", "store_key"),
                                          ("category_key", "cat_dim", "category_key")))


def _unique(table, keys, source, label):
    k = ", ".join(keys)
    null = " OR ".join(f"{x} IS NULL" for x in keys)
    return f"""SELECT '{table}' AS table_name, '{label}' AS key_columns,
      CAST((SELECT count(*) FROM {source}) AS BIGINT) AS rows,
      CAST((SELECT count(*) FROM {source} WHERE {null}) AS BIGINT) AS null_keys,
      CAST((SELECT count(*) FROM (SELECT {k} FROM {source} WHERE NOT ({null}) GROUP BY {k} HAVING count(*) > 1))
        AS BIGINT) AS duplicated_values,
      CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {source} WHERE NOT ({null})
            GROUP BY {k} HAVING count(*) > 1)) AS BIGINT) AS surplus_rows"""


CHECK_UNIQUE_KEYS = STAR + "SELECT *, null_keys = 0 AND surplus_rows = 0 AS ok FROM (" + " UNION ALL ".join([
    _unique("fact_order", ["order_key"], "(SELECT row_number() OVER () AS order_key FROM fact)", "order_key"),
    _unique("fact_order", ["order_number"], "fact", "order_number"),
    _unique("dim_date", ["date_key"], "date_dim", "date_key"),
    _unique("dim_store", ["store_key"], "store_dim", "store_key"),
    _unique("dim_store", ["match_key"], "store_dim", "match_key"),
    _unique("dim_category", ["category_key"], "cat_dim", "category_key"),
    _unique("dim_area", ["area_key"], "area_dim", "area_key"),
    _unique("bridge_store_area", ["store_code", "area_key"], "bridge", "store_code,area_key"),
]) + ")"

CHECK_ROW_COUNTS = STAR + """SELECT *, actual_rows = expected_rows AS ok FROM (
  SELECT 'dim_date' AS table_name, CAST((SELECT count(*) FROM date_dim) AS BIGINT) AS actual_rows,
    CAST((SELECT coalesce(date_diff('day', lo, hi) + 1, 0) + 1 FROM bounds) AS BIGINT) AS expected_rows
  UNION ALL SELECT 'dim_store', (SELECT count(*) FROM store_dim),
    (SELECT count(DISTINCT trim(store_code, ' ')) + 1 FROM stg_stores)
  UNION ALL SELECT 'dim_category', (SELECT count(*) FROM cat_dim),
    (SELECT count(DISTINCT strip_accents(upper(category))) + 1 FROM stg_orders)
  UNION ALL SELECT 'dim_area', (SELECT count(*) FROM area_dim),
    (SELECT count(DISTINCT trim(area_code, ' ')) + 1 FROM stg_store_areas)
  UNION ALL SELECT 'bridge_store_area', (SELECT count(*) FROM bridge),
    (SELECT count(*) FROM (SELECT DISTINCT trim(store_code, ' '), trim(area_code, ' ') FROM stg_store_areas))
  UNION ALL SELECT 'fact_order', (SELECT count(*) FROM fact), (SELECT count(*) FROM stg_orders))"""

RECONCILE_ALLOCATION = STAR + f"""SELECT CAST(t AS DECIMAL(38,2)) AS total_revenue,
  CAST(a AS DECIMAL(38,6)) AS allocated_revenue, CAST(u AS DECIMAL(38,2)) AS unallocated_revenue,
  CAST(coalesce(a, 0) + coalesce(u, 0) - coalesce(t, 0) AS DECIMAL(38,6)) AS difference,
  coalesce(a, 0) + coalesce(u, 0) - coalesce(t, 0) = 0 AS ok
  FROM (SELECT {_TOT_REV} AS t, (SELECT sum(contribution) FROM {_CONTRIB}) AS a,
    (SELECT sum(f.net_amount) FROM fact f JOIN store_dim s ON s.store_key = f.store_key
     WHERE f.store_key = -1 OR s.store_code NOT IN (SELECT store_code FROM bridge)) AS u)"""

CHECK_STORE_MATCHING = STAR + """SELECT CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE pre_name IS NULL) AS BIGINT) AS blank_names,
  CAST(count(*) FILTER (WHERE matched AND NOT aliased) AS BIGINT) AS direct_matches,
  CAST(count(*) FILTER (WHERE matched AND aliased) AS BIGINT) AS alias_matches,
  CAST(count(*) FILTER (WHERE pre_name IS NOT NULL AND NOT matched) AS BIGINT) AS unmatched,
  count(*) FILTER (WHERE pre_name IS NOT NULL AND NOT matched) = 0 AS ok
  FROM (SELECT pre_name, store_key <> -1 AS matched, pre_name IN (SELECT alias_name FROM store_aliases) AS aliased FROM fact)"""

# ----------------------------------------------------------------- profiling

_PROFILED = ("store_name", "category", "discount", "channel")

SPELLING_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_exact, "
    f"CAST(count(DISTINCT {fold(c)}) AS BIGINT) AS distinct_folded FROM stg_orders" for c in _PROFILED)

_ORDER_COLUMNS = ("order_number", "ordered_at", "erp_at", "picked_on", "invoiced_on", "dispatched_on",
                  "delivered_on", "store_name", "store_code", "category", "discount", "channel",
                  "item_count", "net_amount", "gross_amount", "discount_amount", "returned_units",
                  "cancelled_items", "weight_kg", "freight", "delivery_district")

BLANK_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL OR trim({c}, ' ') IN ('', '-')) AS BIGINT) AS blanks, "
    f"{rr(f'100*count(*) FILTER (WHERE {c} IS NULL OR trim({c}, {chr(39)} {chr(39)}) IN ({chr(39)}{chr(39)}, {chr(39)}-{chr(39)}))', 'count(*)')} AS pct_blank "
    f"FROM stg_orders" for c in _ORDER_COLUMNS)

DATE_MASK_AUDIT = f"""SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(a) AS BIGINT) AS month_first,
  CAST(count(b) AS BIGINT) AS day_first, CAST(count(*) FILTER (WHERE a <> b) AS BIGINT) AS both_disagree,
  CAST(count(*) FILTER (WHERE a IS NULL AND b IS NULL) AS BIGINT) AS neither
  FROM (SELECT {us_ts('ordered_at')} AS a, {us_ts('ordered_at', True)} AS b FROM stg_orders)"""

DISCOUNT_FLAG_MAP = f"""SELECT discount AS raw_discount, {discount('discount')} AS discount,
  CAST(count(*) AS BIGINT) AS orders FROM stg_orders GROUP BY 1"""

CHANNEL_MAP = f"""SELECT channel AS raw_channel, {channel('channel')} AS channel,
  CAST(count(*) AS BIGINT) AS orders FROM stg_orders GROUP BY 1"""

STORE_NAME_MAP = f"""SELECT s.raw_store_name, coalesce(a.canonical_name, s.pre) AS cleaned_name, s.orders
  FROM (SELECT store_name AS raw_store_name, {clean('store_name')} AS pre, CAST(count(*) AS BIGINT) AS orders
        FROM stg_orders GROUP BY 1) s
  LEFT JOIN store_aliases a ON a.alias_name = s.pre"""

UNMATCHED_STORE_NAMES = STAR + f"""SELECT cleaned_name, CAST(sum(orders) AS BIGINT) AS orders,
  min(raw_store_name) AS raw_example
  FROM ({STORE_NAME_MAP})
  WHERE cleaned_name IS NOT NULL
    AND cleaned_name NOT IN (SELECT match_key FROM store_dim WHERE store_key <> -1 AND match_key IS NOT NULL)
  GROUP BY cleaned_name"""

# DuckDB's levenshtein counts bytes; folded store names keep one multi-byte
# character (the no-break space), so it is mapped to a single byte before measuring.
_LEV = "levenshtein(replace({a}, chr(160), chr(1)), replace({b}, chr(160), chr(1)))"

SUGGEST_STORE_ALIASES = STAR + f"""SELECT u.cleaned_name, u.orders,
  CASE WHEN count(DISTINCT k.match_key) FILTER (WHERE {_LEV.format(a='u.cleaned_name', b='k.match_key')} = d.dmin) = 1
       THEN min(k.match_key) FILTER (WHERE {_LEV.format(a='u.cleaned_name', b='k.match_key')} = d.dmin) END AS suggestion,
  CAST(d.dmin AS INTEGER) AS distance,
  CAST(coalesce(count(DISTINCT k.match_key) FILTER (WHERE {_LEV.format(a='u.cleaned_name', b='k.match_key')} = d.dmin), 0)
       AS BIGINT) AS candidates
  FROM (SELECT cleaned_name, CAST(sum(orders) AS BIGINT) AS orders FROM ({STORE_NAME_MAP})
        WHERE cleaned_name IS NOT NULL AND cleaned_name NOT IN
          (SELECT match_key FROM store_dim WHERE store_key <> -1 AND match_key IS NOT NULL)
        GROUP BY cleaned_name) u
  CROSS JOIN (SELECT DISTINCT match_key FROM store_dim WHERE store_key <> -1 AND match_key IS NOT NULL) k
  JOIN (SELECT u2.cleaned_name,
          CASE WHEN min({_LEV.format(a='u2.cleaned_name', b='k2.match_key')}) <= 2
               THEN min({_LEV.format(a='u2.cleaned_name', b='k2.match_key')}) END AS dmin
        FROM (SELECT DISTINCT cleaned_name FROM ({STORE_NAME_MAP}) WHERE cleaned_name IS NOT NULL) u2
        CROSS JOIN (SELECT DISTINCT match_key FROM store_dim WHERE store_key <> -1 AND match_key IS NOT NULL) k2
        GROUP BY 1) d ON d.cleaned_name = u.cleaned_name
  GROUP BY u.cleaned_name, u.orders, d.dmin"""

AMBIGUOUS_AMOUNT_AUDIT = f"""SELECT CAST(count(*) AS BIGINT) AS ambiguous_lines,
  CAST(coalesce(sum({money('net_amount')}), 0) AS DECIMAL(38,2)) AS as_decimal,
  CAST(coalesce(sum(CAST(replace({money_text('net_amount')}, '.', '') AS DECIMAL(38,0))), 0) AS DECIMAL(38,2))
    AS as_thousands,
  CAST(coalesce(sum(CAST(replace({money_text('net_amount')}, '.', '') AS DECIMAL(38,0))), 0)
       - coalesce(sum({money('net_amount')}), 0) AS DECIMAL(38,2)) AS difference
  FROM stg_orders WHERE regexp_matches({money_text('net_amount')}, '^-?\\d{{1,3}}(\\.\\d{{3}})+$')"""

STORE_CODE_CROSSCHECK = STAR + """SELECT st.status, CAST(count(x.status) AS BIGINT) AS lines
  FROM (SELECT unnest(['no_code', 'agree', 'disagree', 'rescuable', 'unknown_code']) AS status) st
  LEFT JOIN (
    SELECT CASE WHEN f.store_code IS NULL OR trim(f.store_code, ' ') = '' THEN 'no_code'
                WHEN f.store_key <> -1 AND upper(replace(replace(f.store_code, ' ', ''), '-', ''))
                     = upper(replace(replace(s.store_code, ' ', ''), '-', '')) THEN 'agree'
                WHEN f.store_key <> -1 THEN 'disagree'
                WHEN upper(replace(replace(f.store_code, ' ', ''), '-', '')) IN
                     (SELECT upper(replace(replace(store_code, ' ', ''), '-', '')) FROM store_dim
                      WHERE store_key <> -1) THEN 'rescuable'
                ELSE 'unknown_code' END AS status
    FROM fact f JOIN store_dim s ON s.store_key = f.store_key) x ON x.status = st.status
  GROUP BY st.status"""

QUARANTINE_ORDER_ROWS = STAR + """, q AS (
  SELECT f.*, (SELECT count(*) FROM lines l2 WHERE l2.order_number = f.order_number) AS same_number FROM fact f)
  SELECT order_number, reason FROM (
    SELECT order_number, 'bad_order_time' AS reason FROM q WHERE ordered_at IS NULL
    UNION ALL SELECT order_number, 'no_store_name' FROM q WHERE pre_name IS NULL
    UNION ALL SELECT order_number, 'unknown_store' FROM q WHERE pre_name IS NOT NULL AND store_key = -1
    UNION ALL SELECT order_number, 'bad_amount' FROM q
      WHERE amount_text IS NOT NULL AND amount_text NOT IN ('', '-') AND net_amount IS NULL
    UNION ALL SELECT order_number, 'negative_lag' FROM q WHERE days_to_pick < 0 OR days_to_invoice < 0
      OR days_to_dispatch < 0 OR days_to_deliver < 0 OR days_total < 0
    UNION ALL SELECT order_number, 'milestone_gap' FROM q
      WHERE (invoiced IS NOT NULL AND picked IS NULL)
         OR (dispatched IS NOT NULL AND (picked IS NULL OR invoiced IS NULL))
         OR (delivered IS NOT NULL AND (picked IS NULL OR invoiced IS NULL OR dispatched IS NULL))
    UNION ALL SELECT order_number, 'repeated_order' FROM q WHERE same_number > 1)"""

_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"

LATEST_ORDER_STATE = f"""WITH u AS (
  SELECT trim(order_number, ' ') AS order_number,
         CASE WHEN regexp_matches(trim(extracted_at, ' '), '{_TS}')
              THEN try_strptime(trim(extracted_at, ' '), '%Y-%m-%d %H:%M:%S') END AS ext_at,
         {iso_date('picked_on')} AS picked_on, {iso_date('invoiced_on')} AS invoiced_on,
         {iso_date('dispatched_on')} AS dispatched_on, {iso_date('delivered_on')} AS delivered_on
  FROM stg_order_updates)
SELECT order_number,
  (max(struct_pack(a := ext_at, b := picked_on)) FILTER (WHERE picked_on IS NOT NULL)).b AS picked_on,
  (max(struct_pack(a := ext_at, b := invoiced_on)) FILTER (WHERE invoiced_on IS NOT NULL)).b AS invoiced_on,
  (max(struct_pack(a := ext_at, b := dispatched_on)) FILTER (WHERE dispatched_on IS NOT NULL)).b AS dispatched_on,
  (max(struct_pack(a := ext_at, b := delivered_on)) FILTER (WHERE delivered_on IS NOT NULL)).b AS delivered_on,
  max(ext_at) AS last_extracted_at
FROM u WHERE ext_at IS NOT NULL GROUP BY order_number"""

MERGE_ORDER_UPDATES = STAR + f""", st AS ({LATEST_ORDER_STATE.replace('WITH u AS', 'WITH u2 AS').replace('FROM u WHERE', 'FROM u2 WHERE')}),
m AS (
  SELECT l.order_number, l.erp_day, coalesce(st.picked_on, l.picked) AS picked,
         coalesce(st.invoiced_on, l.invoiced) AS invoiced, coalesce(st.dispatched_on, l.dispatched) AS dispatched,
         coalesce(st.delivered_on, l.delivered) AS delivered
  FROM lines l LEFT JOIN st ON st.order_number = l.order_number)
SELECT order_number, CAST({dkey('delivered')} AS INTEGER) AS delivery_date_key,
  CAST(date_diff('day', erp_day, picked) AS INTEGER) AS days_to_pick,
  CAST(date_diff('day', picked, invoiced) AS INTEGER) AS days_to_invoice,
  CAST(date_diff('day', invoiced, dispatched) AS INTEGER) AS days_to_dispatch,
  CAST(date_diff('day', dispatched, delivered) AS INTEGER) AS days_to_deliver,
  CAST(date_diff('day', erp_day, delivered) AS INTEGER) AS days_total
FROM m"""

# Streaming jobs end with the same rows as their batch counterparts.
STREAM_ORDER_UPDATES = LATEST_ORDER_STATE
STREAM_COMPLETENESS_REPORT = COMPLETENESS_REPORT
STREAM_ORDER_FACT = STAR + """SELECT order_number, CAST(order_date_key AS INTEGER) AS order_date_key,
  CAST(delivery_date_key AS INTEGER) AS delivery_date_key, CAST(store_key AS BIGINT) AS store_key,
  CAST(category_key AS BIGINT) AS category_key, discount, channel, ordered_at, item_count, net_amount,
  days_to_pick, days_to_invoice, days_to_dispatch, days_to_deliver, days_total FROM fact"""


def _stage_pick() -> str:
    """CASE naming the stage with the largest exact mean s_<stage>/n_<stage>."""
    stages = [name for name, _ in R.STAGES]
    pick = "CASE"
    for i, name in enumerate(stages):
        conds = [f"n_{name} > 0"]
        for j, other in enumerate(stages):
            if j == i:
                continue
            op = ">" if j < i else ">="
            conds.append(f"(n_{other} = 0 OR {H(f's_{name}')}*n_{other} {op} {H(f's_{other}')}*n_{name})")
        pick += f" WHEN {' AND '.join(conds)} THEN '{name}'"
    return pick + " END"


STORE_SCORECARD = STAR + f"""SELECT store_code, size_band, CAST(orders AS BIGINT) AS orders,
  {money_out('rev')} AS revenue, {rr('100*open', 'orders')} AS pct_open,
  {rr('s_dispatch', 'n_dispatch')} AS avg_days_to_dispatch, {rr('s_t', 'n_t')} AS avg_days_total,
  {rr('1000*items', 'population')} AS items_per_1000, {_stage_pick()} AS bottleneck_stage
  FROM (SELECT s.store_code, s.size_band, s.population, count(f.store_key) AS orders,
          sum(f.net_amount) AS rev, count(*) FILTER (WHERE f.delivery_date_key = -1) AS open,
          sum(f.item_count) AS items, sum(f.days_total) AS s_t, count(f.days_total) AS n_t,
          {', '.join(f"sum(f.{lag}) AS s_{name}, count(f.{lag}) AS n_{name}" for name, lag in R.STAGES)}
        FROM store_dim s LEFT JOIN fact f ON f.store_key = s.store_key
        WHERE s.store_key <> -1 GROUP BY s.store_code, s.size_band, s.population)"""

BUILD_WAREHOUSE = STAR + """SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM date_dim
  UNION ALL SELECT 'dim_store', count(*) FROM store_dim
  UNION ALL SELECT 'dim_category', count(*) FROM cat_dim
  UNION ALL SELECT 'dim_area', count(*) FROM area_dim
  UNION ALL SELECT 'bridge_store_area', count(*) FROM bridge
  UNION ALL SELECT 'fact_order', count(*) FROM fact"""

EXTEND_CATEGORY_DIMENSION = STAR + f""", early AS (
  SELECT {fold('category')} AS f, min(category) AS raw_category FROM stg_orders
  WHERE category IS NOT NULL AND {us_ts('ordered_at')} < TIMESTAMP '2024-01-01' GROUP BY 1),
early_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY f) AS BIGINT) AS category_key, raw_category,
         {category_label('f', 0)} AS category_name, {category_label('f', 1)} AS category_group
  FROM early
  UNION ALL SELECT -1, 'N/I', 'Nao Informado', 'Nao Informado')
SELECT * FROM early_dim
UNION ALL
SELECT (SELECT max(category_key) FROM early_dim) + row_number() OVER (ORDER BY f), raw_category,
       {category_label('f', 0)}, {category_label('f', 1)}
FROM cat_spell WHERE f NOT IN (SELECT f FROM early)"""

OPEN_ORDERS_AGING = STAR + """SELECT size_band, age_bucket, CAST(count(*) AS BIGINT) AS orders,
  """ + rr("100*count(*)", "max(band_open)") + """ AS pct_of_open
  FROM (SELECT s.size_band,
          CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 7 THEN '0-7' WHEN age <= 14 THEN '8-14'
               WHEN age <= 30 THEN '15-30' ELSE '31+' END AS age_bucket,
          count(*) OVER (PARTITION BY s.size_band) AS band_open
        FROM (SELECT f.*, date_diff('day', coalesce(f.dispatched, f.invoiced, f.picked, f.erp_day,
                       CAST(f.ordered_at AS DATE)), (SELECT max(CAST(ordered_at AS DATE)) FROM lines)) AS age
              FROM fact f WHERE f.delivery_date_key = -1) o
        JOIN store_dim s ON s.store_key = o.store_key)
  GROUP BY size_band, age_bucket"""

_CHECK_SQL = (("check_row_counts", CHECK_ROW_COUNTS), ("check_unique_keys", CHECK_UNIQUE_KEYS),
              ("check_foreign_keys", CHECK_FOREIGN_KEYS), ("check_bridge_weights", CHECK_BRIDGE_WEIGHTS),
              ("check_classification", CHECK_CLASSIFICATION), ("reconcile_allocation", RECONCILE_ALLOCATION),
              ("check_fact_invariants", CHECK_FACT_INVARIANTS))

VERIFY_LOAD = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS checked_rows, "
    f"CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS violations, "
    f"count(*) FILTER (WHERE NOT ok) = 0 AS passed FROM ({sql})" for name, sql in _CHECK_SQL)

# ----------------------------------------------------------------- analyses

# The newest line of each order takes the place of the order extract.
CURRENT_ORDER_FACT = f"""WITH stg_orders AS (
  SELECT trim(l.order_number, ' ') AS order_number, NULL AS store_code,
         l.* EXCLUDE (order_number, picked_on, invoiced_on, dispatched_on, delivered_on),
         {', '.join(f"coalesce(CAST(u.{m} AS VARCHAR), l.{m}) AS {m}" for m in ('picked_on', 'invoiced_on', 'dispatched_on', 'delivered_on'))}
  FROM stg_order_loads l LEFT JOIN ({LATEST_ORDER_STATE}) u ON u.order_number = trim(l.order_number, ' ')
  WHERE load_sequence = (SELECT max(m.load_sequence) FROM stg_order_loads m WHERE trim(m.order_number, ' ') = trim(l.order_number, ' '))),
""" + STAR.removeprefix("WITH ") + """SELECT f.order_number, s.load_sequence, CAST(f.order_date_key AS INTEGER) AS order_date_key,
  CAST(f.delivery_date_key AS INTEGER) AS delivery_date_key, f.store_key, c.category_name, f.discount, f.channel, f.item_count, f.net_amount,
  f.days_to_pick, f.days_to_invoice, f.days_to_dispatch, f.days_to_deliver, f.days_total
  FROM fact f JOIN cat_dim c USING (category_key) JOIN stg_orders s USING (order_number)"""

DISCOUNT_BY_ORDER_SIZE = f"""WITH l AS (
  SELECT {money('gross_amount')} AS gross, {money('net_amount')} AS net, {discount('discount')} AS label FROM stg_orders),
ranked AS (
  SELECT *, CAST(ceil(10 * count(*) OVER (ORDER BY gross RANGE UNBOUNDED PRECEDING) / CAST(count(*) OVER () AS DECIMAL(18,0))) AS INTEGER) AS size_decile
  FROM l WHERE gross IS NOT NULL)
SELECT size_decile, min(gross) AS min_gross, max(gross) AS max_gross, count(*) AS orders,
  count(*) FILTER (WHERE label = 'Sim') AS discounted_orders, count(*) FILTER (WHERE label = 'Nao') AS full_orders,
  {rr("(100 * count(*) FILTER (WHERE label = 'Sim'))", "count(*) FILTER (WHERE label IN ('Sim', 'Nao'))")} AS pct_discounted,
  {rr("(100 * sum(net) FILTER (WHERE label = 'Sim'))", "(100 * count(net) FILTER (WHERE label = 'Sim'))")} AS avg_ticket_discounted,
  {rr("(100 * sum(net) FILTER (WHERE label = 'Nao'))", "(100 * count(net) FILTER (WHERE label = 'Nao'))")} AS avg_ticket_full
FROM ranked GROUP BY size_decile"""

MISSING_MEASURE_BIAS = STAR + """, groups AS (
  SELECT 'store' AS dimension, s.store_code AS value, item_count, net_amount FROM fact JOIN store_dim s USING (store_key)
  UNION ALL SELECT 'channel', channel, item_count, net_amount FROM fact),
whole AS (SELECT count(*) FILTER (WHERE item_count IS NULL) / count(*) AS i, count(*) FILTER (WHERE net_amount IS NULL) / count(*) AS a FROM fact)
SELECT dimension, value, count(*) AS orders, count(*) FILTER (WHERE item_count IS NULL) AS no_item_count,
  count(*) FILTER (WHERE net_amount IS NULL) AS no_net_amount,
  CASE WHEN any_value(i) NOT IN (0, 1) THEN round((count(*) FILTER (WHERE item_count IS NULL) / count(*) - any_value(i))
    / sqrt(any_value(i) * (1 - any_value(i)) / count(*)), 4) END AS items_z,
  CASE WHEN any_value(a) NOT IN (0, 1) THEN round((count(*) FILTER (WHERE net_amount IS NULL) / count(*) - any_value(a))
    / sqrt(any_value(a) * (1 - any_value(a)) / count(*)), 4) END AS amount_z
FROM groups, whole GROUP BY dimension, value"""

CATEGORY_MIX_BY_MONTH = STAR + f""", marked AS (
  SELECT coalesce(strftime(ordered_at, '%Y-%m'), 'N/I') AS year_month, {category_label('cat_fold', 0)} AS category_name, net_amount,
         cat_fold IS NOT NULL AND NOT coalesce(bool_or(ordered_at < TIMESTAMP '2024-02-01') OVER (PARTITION BY cat_fold), false) AS fresh
  FROM lines),
months AS (SELECT year_month, sum(net_amount) AS whole FROM marked GROUP BY 1)
SELECT year_month, category_name, count(*) AS orders, {money_out('sum(net_amount)')} AS revenue,
  {rr(f"(100 * {cents('sum(net_amount)')})", cents('any_value(whole)'))} AS pct_of_month,
  {rr(f"(100 * {cents('coalesce(sum(net_amount) FILTER (WHERE fresh), 0)')})", cents('any_value(whole)'))} AS pct_new_spellings
FROM marked JOIN months USING (year_month) GROUP BY year_month, category_name"""

RECONCILE_ORDER_AMOUNTS = f"""WITH l AS (
  SELECT {money('net_amount')} AS net, {money('gross_amount')} - {money('discount_amount')} AS expected,
         {money_text('net_amount')} AS amount_text FROM stg_orders),
s AS (
  SELECT *, CASE WHEN net = expected THEN 'agrees'
    WHEN regexp_matches(amount_text, '^-?\\d{{1,3}}(\\.\\d{{3}})+$') AND CAST(replace(amount_text, '.', '') AS DECIMAL(18,2)) = expected THEN 'agrees_as_thousands'
    WHEN net IS NULL OR expected IS NULL THEN 'not_checkable' ELSE 'disagrees' END AS status FROM l)
SELECT v.status, count(s.status) AS lines, CAST(coalesce(sum(net), 0) AS DECIMAL(38,2)) AS revenue,
  CAST(coalesce(sum(CASE WHEN s.status = 'agrees_as_thousands' THEN expected ELSE net END), 0) AS DECIMAL(38,2)) AS settled_revenue
FROM (VALUES ('agrees'), ('agrees_as_thousands'), ('not_checkable'), ('disagrees')) v(status) LEFT JOIN s USING (status) GROUP BY v.status"""

BACKLOG_BY_DAY = STAR + """, depots AS (
  SELECT s.store_key, coalesce(nullif(trim(r.depot_code, ' '), ''), 'Nao Informado') AS depot_code
  FROM store_dim s LEFT JOIN store_first r ON r.code = s.store_code AND s.store_key <> -1),
waiting_days AS (
  SELECT CAST(unnest(generate_series(min(erp_day), max(CAST(ordered_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM lines)
SELECT day, depot_code, CASE WHEN dispatched <= day THEN 'dispatched' WHEN invoiced <= day THEN 'invoiced'
    WHEN picked <= day THEN 'picked' ELSE 'none' END AS last_stage,
  CAST(count(*) AS BIGINT) AS orders, """ + rr("sum(date_diff('day', erp_day, day))", "count(*)") + """ AS avg_days_open
  FROM fact JOIN depots USING (store_key) JOIN waiting_days ON erp_day <= day AND (delivered IS NULL OR delivered > day)
  GROUP BY ALL"""
