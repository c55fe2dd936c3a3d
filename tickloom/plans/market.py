"""Plans for cross-symbol analytics: rankings, breakdowns, venues and correlations."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import activity, returns, venues
from tickloom.operators.trades import minute_returns
from tickloom.plans.sql_views import (
    CLOSES_CTE,
    FIRST_PRICE,
    LAST_PRICE,
    PAIR_PATTERN,
    PRICED_CTE,
    RETURNS_CTE,
    slot,
)
from tickloom.sources.captures import read_trades


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five gainers and top five losers in each hour.

    One row per hour, direction and rank, based on the ratio of the hourly close to the open.
    """
    return activity.find_top_movers(read_trades(spark, data_dir))


TOP_MOVERS_SQL = f"""
with {PRICED_CTE},
hours as (
    select {slot("trade_ts", 3600)} as hour_start, symbol, {FIRST_PRICE} as open_price,
           {LAST_PRICE} as close_price, close_price / open_price as price_ratio,
           count(*) as trade_count
    from priced group by 1, 2
)
select hour_start, if(price_ratio > 1, 'up', 'down') as direction,
       row_number() over (
           partition by hour_start, price_ratio > 1
           order by if(price_ratio > 1, -price_ratio, price_ratio), symbol
       )::int as place,
       * exclude (hour_start)
from hours where price_ratio <> 1 qualify place <= 5
"""


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten largest trades by notional for each symbol and day.

    One row per symbol, day and rank, with the trade's share of the symbol's daily notional.
    """
    return activity.find_largest_trades(read_trades(spark, data_dir))


LARGEST_TRADES_SQL = f"""
with {PRICED_CTE}
select symbol, trade_ts::date as trade_date,
       row_number() over (w order by notional desc, write_id)::int as place,
       write_id, trade_ts, price, volume, notional, notional / sum(notional) over w as day_share
from priced window w as (partition by symbol, trade_ts::date) qualify place <= 10
"""


def notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute notional quantiles, which separate typical and extreme trades better than a mean.

    One row per symbol. Quantiles are approximate: each is an observed value with a rank error below
    0.1%.
    """
    return activity.compute_notional_quantiles(read_trades(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily traded volume by price level.

    One row per symbol, day and price level, each about 0.1% wide. The level with the most trades is
    flagged.
    """
    return activity.compute_volume_profile(read_trades(spark, data_dir))


VOLUME_PROFILE_SQL = f"""
with {PRICED_CTE},
levels as (
    select symbol, trade_ts::date as trade_date, floor(1000 * ln(price))::bigint as price_level,
           count(*) as trade_count, sum(volume) as volume, min(price) as low_price,
           max(price) as high_price
    from priced group by all
)
select *, volume / sum(volume) over w as volume_share,
       row_number() over (w order by trade_count desc, price_level) = 1 as is_busiest
from levels window w as (partition by symbol, trade_date)
"""


def condition_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's trades by condition code.

    One row per symbol and code. A trade is counted once for each of its distinct codes, so shares
    can sum to more than 1.
    """
    return activity.summarize_condition_usage(read_trades(spark, data_dir))


CONDITION_CODE_USAGE_SQL = f"""
with {PRICED_CTE},
coded as (
    select *, unnest(list_distinct(trade_conditions)) as condition_code
    from (select *, count(*) over (partition by symbol) as symbol_trades from priced)
)
select symbol, condition_code, count(*) as trade_count, sum(volume) as volume,
       avg(notional) as avg_price_x_volume, count(*) / max(symbol_trades) as trade_share
from coded group by all
"""


def cross_venue_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's per-minute price spread across venues.

    One row per pair and minute with close prices on at least two venues, including the lowest- and
    highest-priced venues and the spread in basis points.
    """
    return venues.compute_cross_venue_spreads(read_trades(spark, data_dir))


CROSS_VENUE_SPREADS_SQL = f"""
with {CLOSES_CTE},
pairs as (
    select *, split_part(symbol, ':', 1) as venue, split_part(symbol, ':', 2) as pair_name
    from closes where regexp_full_match(symbol, {PAIR_PATTERN})
)
select pair_name, minute_start, count(*) as venue_count, min(close_price) as low_price,
       first(venue order by close_price, venue) as low_venue, max(close_price) as high_price,
       first(venue order by close_price desc, venue) as high_venue,
       10000 * (high_price - low_price) / low_price as spread_bps
from pairs group by 1, 2 having venue_count >= 2
"""


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily turnover by symbol, venue and quote currency.

    Every row covers a single quote currency, since amounts in different currencies cannot be
    summed. Symbols that are not trading pairs are grouped under ``other``.
    """
    return venues.roll_up_turnover(read_trades(spark, data_dir))


TURNOVER_ROLLUP_SQL = f"""
with {PRICED_CTE},
parts as (
    select *, regexp_full_match(symbol, {PAIR_PATTERN}) as is_pair,
           if(is_pair, split_part(symbol, ':', 1), 'other') as venue,
           if(is_pair, split_part(symbol, '-', 2), 'other') as quote_asset
    from priced
),
members as (
    select *, trade_ts::date as trade_date, unnest(['symbol', 'venue', 'quote']) as grain,
           unnest([symbol, venue, quote_asset]) as member_name
    from parts
)
select trade_date, quote_asset, grain, member_name, count(*) as trade_count,
       count(distinct symbol) as symbol_count, sum(notional) as turnover,
       turnover / sum(turnover) over (partition by trade_date, quote_asset, grain) as turnover_share
from members group by 1, 2, 3, 4
"""


def usd_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily USD price for every asset, using cross rates for those with no USD pair.

    One row per day and asset, with the hop count and last pair of its conversion path. Assets with
    no conversion path to USD have null values.
    """
    return venues.compute_usd_cross_rates(read_trades(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly realized volatility.

    One row per symbol and hour with a one-minute return. Values are not annualized.
    """
    return returns.compute_realized_volatility(
        minute_returns(read_trades(spark, data_dir))
    )


REALIZED_VOLATILITY_SQL = f"""
with {RETURNS_CTE}
select symbol, {slot("minute_start", 3600)} as hour_start, count(*) as return_count,
       sqrt(sum(r * r)) as volatility, sqrt(sum(if(r < 0, r * r, 0))) as downside_volatility,
       max(abs(r)) as largest_move
from returns group by all
"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta to the rest of the market.

    One row per symbol with at least 10 minutes of paired returns, including the slope and R-squared
    from regressing its returns on the mean return of all other symbols.
    """
    return returns.compute_market_beta(minute_returns(read_trades(spark, data_dir)))


MARKET_BETA_SQL = f"""
with {RETURNS_CTE},
paired as (
    select symbol, r, avg(r) over (
        partition by minute_start
        rows between unbounded preceding and unbounded following exclude current row
    ) as market
    from returns
)
select symbol, count(*) as minute_count,
       if(min(market) < max(market), regr_slope(r, market), null) as beta,
       if(min(market) < max(market) and min(r) < max(r), corr(r, market) ** 2, null) as r_squared
from paired where market is not null group by symbol having minute_count >= 10
"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the symbols' one-minute returns.

    One row per pair of symbols with at least 10 overlapping minutes of returns. Only the
    overlapping minutes are used.
    """
    return returns.return_correlations(minute_returns(read_trades(spark, data_dir)))


_CORRELATIONS = f"""{RETURNS_CTE},
correlations as (
    select a.symbol as symbol_a, b.symbol as symbol_b, count(*) as minute_count,
           if(min(a.r) < max(a.r) and min(b.r) < max(b.r), corr(a.r, b.r), null) as correlation
    from returns a join returns b on a.minute_start = b.minute_start and a.symbol <> b.symbol
    group by all
)"""

RETURN_CORRELATIONS_SQL = f"""
with {_CORRELATIONS} select * from correlations where symbol_a < symbol_b and minute_count >= 10
"""


def comoving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols with correlated returns to identify shared risk exposure.

    One row per symbol with at least 15 returns. Groups are the connected components of a graph that
    links two symbols if their correlation is at least 0.7 over 15 or more overlapping minutes.
    """
    return returns.comoving_groups(minute_returns(read_trades(spark, data_dir)))


COMOVING_GROUPS_SQL = f"""
with recursive {_CORRELATIONS},
links as (select * from correlations where minute_count >= 15 and correlation >= 0.7),
reached as (
    select symbol, symbol as member from returns group by symbol having count(*) >= 15
    union select symbol, symbol_b from reached join links on symbol_a = member
)
select symbol, min(member) as group_symbol, count(*) as group_size,
       (select count(*) from links where symbol_a = symbol) as link_count
from reached group by symbol
"""
