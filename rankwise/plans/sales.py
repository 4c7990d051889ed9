"""Sales reports over the current version of every sale.

The sale feed repeats messages and re-sends corrected sales, so almost every report
starts from ``current_sales``: one row per sale_id, its latest received version, with
sale_date parsed. Reports that need the seller join it to the staff export on
employee_id (inner join: unknown and NULL sellers drop out).

Money is summed as decimals (``money_sum``) so totals, running totals and shares are
exact whatever the partitioning. Per-seller and per-region orderings go through
``ordered_columns`` (a seller making a third of all sales is spread over range blocks);
windows over frames already aggregated to days or months use plain windows, as those
groups are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.dates import is_bad_date, month_start, parse_date
from rankwise.functions.labels import (FIRST_MONTH, GROWTH, DECLINE, STABLE, FIRST_SALE,
                                       change_percentage, trend_label)
from rankwise.functions.numeric import as_money, money_mean, money_sum, percent, ratio
from rankwise.operators.current import current_sales, tasks_for
from rankwise.operators.metrics import count_where, metrics_table
from rankwise.operators.ordered import asc, desc, ordered_columns
from rankwise.operators.topk import top_k_with_ties
from rankwise.operators.value_ranks import ROWS, with_value_rank
from rankwise.session import stored_at, work_dir
from rankwise.sources.tables import (employee_keys, load_employees, read_raw,
                                     type_sale_records)

SALE_COLUMNS = ["sale_id", "employee_id", "sale_date", "amount", "region",
                "product_category", "received_at"]
JOINED_COLUMNS = ["sale_id", "employee_id", "employee_name", "department", "sale_date",
                  "amount", "region", "product_category"]
BY_DAY = [asc("sale_date")]
BY_SALE = [asc("sale_id")]


def _dec_to_double(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


# ---------------------------------------------------------------- building blocks

def current_sales_of(raw_sale_records: DataFrame) -> DataFrame:
    """Each sale_id once, from its latest received row, sale_date parsed."""
    return type_sale_records(current_sales(raw_sale_records))


def join_sellers(sales: DataFrame, employees: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Sales with the seller's name and department; unknown or NULL sellers drop out.

    No broadcast hint: the staff table grows with the data, so the join strategy is left
    to adaptive execution, which broadcasts it only when its measured size is small. Reports
    per seller aggregate before they join (see ``_seller_totals``).
    """
    staff = employees.select("employee_id", "employee_name", "department", *extra)
    return sales.join(staff, "employee_id", "inner")


def _seller_totals(raw_sale_records: DataFrame) -> DataFrame:
    """Sales, known amounts and their exact sum per seller id, before any join.

    A seller with a large share of all sales is combined map-side here, and the join to the
    staff table that follows sees one row of each seller.
    """
    return current_sales(raw_sale_records).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("__sales"), F.count("amount").alias("__known"),
        F.sum(as_money("amount")).alias("__total"))


def joined_sales_of(employees: DataFrame, raw_sale_records: DataFrame, extra: list[str] = ()) -> DataFrame:
    joined = join_sellers(current_sales_of(raw_sale_records), employees, list(extra))
    return joined.select(*JOINED_COLUMNS, *extra)


def _sellers_in_order(joined: DataFrame, **outputs) -> DataFrame:
    """Per-seller ordered columns: by sale_date (NULL first), then sale_id."""
    return ordered_columns(joined, ["employee_id"], BY_DAY, BY_SALE, **outputs)


# ---------------------------------------------------------------- loads and listings

def sale_records_dedup_of(raw_sale_records: DataFrame) -> DataFrame:
    """The current sales table: one row per sale_id from its latest received row."""
    return current_sales_of(raw_sale_records).select(*SALE_COLUMNS)


def sales_with_known_amount_of(raw_sale_records: DataFrame) -> DataFrame:
    """Current sales whose amount is known (zero and negative amounts kept)."""
    return (current_sales(raw_sale_records).where(F.col("amount").isNotNull())
            .select("sale_id", "employee_id", "amount"))


def orphan_sales_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Current sales naming a seller id absent from the staff export."""
    sales = current_sales_of(raw_sale_records).where(F.col("employee_id").isNotNull())
    return (sales.join(employee_keys(employees), "employee_id", "left_anti")
            .select("sale_id", "employee_id", "sale_date", "amount"))


def largest_first(sales: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sales by amount, largest first and NULL last.

    Sales of one amount, or of none, are ordered by sale_id. Without that they would all be
    sorted by a single task, however many there are. ``tasks`` is how many share the rows, if not
    the session's shuffle partitions.
    """
    order = [F.col("amount").desc_nulls_last(), F.col("sale_id")]
    return sales.repartitionByRange(tasks, *order).sortWithinPartitions(*order) if tasks else sales.orderBy(*order)


def employee_sales_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Current sales with seller name and department, largest amount first.

    Sales of a large table meet the staff in hash tables, as a sort by seller would take the more
    memory the larger the table is.
    """
    tasks = tasks_for(raw_sale_records)
    staff = employees.hint("shuffle_hash") if tasks else employees
    return largest_first(joined_sales_of(staff, raw_sale_records), tasks)


def late_sales_report_of(raw_sale_records: DataFrame, hours: int = 48) -> DataFrame:
    """Distinct sale messages received more than ``hours`` after 00:00 of the sale day.

    Late rows are filtered before de-duplication; copies are identical in
    (sale_id, received_at), so de-duplicating on that pair is exact and cheaper than on
    the whole row.
    """
    sales = type_sale_records(raw_sale_records)
    deadline = F.col("sale_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hours))
    late = sales.where(F.col("sale_date").isNotNull() & (F.col("received_at") > deadline))
    return late.dropDuplicates(["sale_id", "received_at"]).select(
        "sale_id", "sale_date", "received_at",
        F.datediff(F.to_date("received_at"), F.col("sale_date")).alias("days_late"))


def sales_before_hire_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Joined sales dated before the seller's hire date."""
    joined = joined_sales_of(employees, raw_sale_records, ["hire_date"])
    return joined.where(F.col("sale_date") < F.col("hire_date")).select(
        "sale_id", "employee_id", "sale_date", "hire_date")


def days_to_first_sale_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Days from hire to first dated sale for each employee with a valid hire date."""
    first = (current_sales_of(raw_sale_records).where(F.col("sale_date").isNotNull())
             .groupBy("employee_id").agg(F.min("sale_date").alias("first_sale_date")))
    hired = employees.where(F.col("hire_date").isNotNull())
    return join_sellers(first, hired, ["hire_date"]).select("employee_id", "hire_date", "first_sale_date",
                        F.datediff("first_sale_date", "hire_date").alias("days_to_first_sale"))


# ---------------------------------------------------------------- per-seller sequences

def sales_running_totals_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Running total, three-sale moving mean and share of the seller's total.

    Ordered per seller by sale_date (NULL first) then sale_id; the moving mean is over
    rows, not days, and ignores NULL amounts.
    """
    return sales_running_totals_from(joined_sales_of(employees, raw_sale_records))


def sales_running_totals_from(joined: DataFrame) -> DataFrame:
    """``sales_running_totals`` on sales already joined to their sellers."""
    money = as_money("amount")
    out = _sellers_in_order(
        joined, running_sum={"__running": money}, group_sum={"__total": money},
        moving={"__sum3": (money, "sum", 3), "__count3": ("amount", "count", 3)})
    return out.select(
        *JOINED_COLUMNS,
        _dec_to_double("__running").alias("running_total"),
        ratio("__sum3", "__count3").alias("moving_avg_3"),
        _dec_to_double("__total").alias("total_employee_sales"),
        percent("amount", _dec_to_double("__total")).alias("percent_of_total"))


def seller_momentum_of(raw_sale_records: DataFrame, short: int = 3, long: int = 30) -> DataFrame:
    """Each sale's mean over the last ``short`` sales against the last ``long`` ones of its seller.

    A short mean above the long one shows a seller who speeds up. The extremes of the long
    stretch and the seller's first and last sale stand beside it. Sales without a seller or a
    valid date are left out; amounts that are NULL count as a sale but not in the means.
    """
    sales = (current_sales_of(raw_sale_records)
             .where(F.col("employee_id").isNotNull() & F.col("sale_date").isNotNull())
             .select("sale_id", "employee_id", "sale_date", "amount", "product_category"))
    money = as_money("amount")
    out = _sellers_in_order(
        sales,
        moving={"__short": (money, "sum", short), "__shorts": ("amount", "count", short),
                "__long": (money, "sum", long), "__longs": ("amount", "count", long),
                "long_min": ("amount", "min", long), "long_max": ("amount", "max", long)},
        group_first={"first_amount": "amount", "first_category": "product_category"},
        group_last={"last_amount": "amount", "last_category": "product_category"})
    return out.select("sale_id", "employee_id", "sale_date", "amount",
                      ratio("__short", "__shorts").alias("short_avg"), ratio("__long", "__longs").alias("long_avg"),
                      "long_min", "long_max", "first_amount", "first_category", "last_amount", "last_category")


def sales_trend_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Each sale against the seller's previous sale: direction and percent change."""
    return sales_trend_from(joined_sales_of(employees, raw_sale_records))


def sales_trend_from(joined: DataFrame) -> DataFrame:
    """``sales_trend`` on sales already joined to their sellers, with the seller's name if they have it."""
    columns = [c for c in ("sale_id", "employee_id", "employee_name", "sale_date", "amount") if c in joined.columns]
    out = _sellers_in_order(joined.select(*columns), lag={"previous_sale": ("amount", 1)})
    return out.select(
        *columns, "previous_sale",
        trend_label("amount", "previous_sale", FIRST_SALE).alias("sales_trend"),
        change_percentage("amount", "previous_sale").alias("growth_percentage"))


def sales_trend_summary_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Per seller, how many sales are first, growth, decline and stable."""
    trend = sales_trend_of(employees, raw_sale_records)
    label = F.col("sales_trend")
    return trend.groupBy("employee_id").agg(
        count_where(label == FIRST_SALE).alias("first_sales"),
        count_where(label == GROWTH).alias("growth_sales"),
        count_where(label == DECLINE).alias("decline_sales"),
        count_where(label == STABLE).alias("stable_sales"))


def seller_growth_streaks_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Longest run of consecutive 'Growth' sales per seller and the number of runs.

    One ordered pass gives every sale its row number, the two amounts before it and the
    one after it, so each row knows whether it is Growth (amount above a known previous
    amount), whether the row before was, and whether the row after is. A run starts at a
    Growth row not preceded by one and ends at a Growth row not followed by one. Only
    these boundary rows go through a second, much smaller ordered pass, which pairs each
    end with the start just before it (runs never interleave).
    """
    joined = joined_sales_of(employees, raw_sale_records).select(
        "sale_id", "employee_id", "sale_date", "amount")
    seq = _sellers_in_order(joined, row_number="__rn",
                            lag={"__p1": ("amount", 1), "__p2": ("amount", 2)},
                            lead={"__n1": ("amount", 1)})
    grows = F.coalesce(F.col("amount") > F.col("__p1"), F.lit(False))
    grew_before = F.coalesce(F.col("__p1") > F.col("__p2"), F.lit(False))
    grows_after = F.coalesce(F.col("__n1") > F.col("amount"), F.lit(False))
    marked = seq.select("employee_id", "__rn", (grows & ~grew_before).alias("__start"),
                        (grows & ~grows_after).alias("__end"))
    bounds = marked.where(F.col("__start") | F.col("__end"))
    paired = ordered_columns(bounds, ["employee_id"], [asc("__rn")], [],
                             lag={"__start_rn": ("__rn", 1)})
    length = F.when(F.col("__start"), F.lit(1)).otherwise(F.col("__rn") - F.col("__start_rn") + 1)
    per_seller = paired.groupBy("employee_id").agg(
        F.max(F.when(F.col("__end"), length)).alias("__longest"),
        F.count(F.when(F.col("__start"), F.lit(1))).alias("__runs"))
    sellers = seq.select("employee_id").distinct()
    return sellers.join(per_seller, "employee_id", "left").select(
        "employee_id",
        F.coalesce("__longest", F.lit(0)).cast("int").alias("longest_growth_streak"),
        F.coalesce("__runs", F.lit(0)).cast("long").alias("growth_streaks"))


def seller_first_last_sale_of(raw_sale_records: DataFrame) -> DataFrame:
    """First and last dated sale per seller (date ties: smallest / largest sale_id)."""
    sales = current_sales_of(raw_sale_records).where(
        F.col("employee_id").isNotNull() & F.col("sale_date").isNotNull())
    key = F.struct("sale_date", "sale_id")
    picked = F.struct("sale_date", "amount")
    agg = sales.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.min_by(picked, key).alias("__first"), F.max_by(picked, key).alias("__last"))
    return agg.select("employee_id", "sale_count",
                      F.col("__first.sale_date").alias("first_sale_date"),
                      F.col("__first.amount").alias("first_amount"),
                      F.col("__last.sale_date").alias("last_sale_date"),
                      F.col("__last.amount").alias("last_amount"))


def seller_days_between_sales_of(raw_sale_records: DataFrame) -> DataFrame:
    """Mean and largest gap in days between a seller's consecutive dated sales.

    Gaps telescope, so the mean gap is (last date - first date) / (sales - 1). The largest gap
    needs only the distinct days of a seller, which the calendar bounds however many sales
    there are; sales of one day are 0 days apart.
    """
    sales = current_sales_of(raw_sale_records).where(
        F.col("employee_id").isNotNull() & F.col("sale_date").isNotNull())
    days = sales.groupBy("employee_id", "sale_date").agg(F.count(F.lit(1)).alias("__sales"))
    previous = F.lag("sale_date").over(Window.partitionBy("employee_id").orderBy("sale_date"))
    agg = days.withColumn("__prev", previous).groupBy("employee_id").agg(
        F.sum("__sales").alias("sale_count"),
        F.min("sale_date").alias("__first"), F.max("sale_date").alias("__last"),
        F.coalesce(F.max(F.datediff("sale_date", "__prev")),
                   F.when(F.sum("__sales") > 1, F.lit(0))).alias("max_gap_days"))
    return agg.select(
        "employee_id", "sale_count",
        F.try_divide(F.datediff("__last", "__first").cast("double"),
                     F.col("sale_count") - 1).alias("avg_gap_days"),
        F.col("max_gap_days").cast("int"))


# ---------------------------------------------------------------- rankings of sales

def sales_performance_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Each sale ranked in its region and category, against regional means.

    The sales travel without names: these come last, with the mean of the seller in the region. A
    sale counts once for each staff row of its seller.
    """
    staff = employees.select("employee_id", "employee_name")
    known = staff.groupBy("employee_id").agg(F.count(F.lit(1)).alias("__times"))
    sales = stored_at(current_sales(raw_sale_records).join(known, "employee_id").select(
        "sale_id", "employee_id", "region", "product_category", "amount", "__times"), work_dir(employees.sparkSession, "known_sales"))
    return _against_peers(sales, _seller_means(sales).join(staff, "employee_id"))


def sales_performance_from(joined: DataFrame) -> DataFrame:
    """``sales_performance`` on sales already joined to their sellers; these are kept once."""
    sales = stored_at(joined.select("sale_id", "employee_id", "employee_name", "region", "product_category", "amount", F.lit(1).alias("__times")),
                      work_dir(joined.sparkSession, "joined_sales"))
    return _against_peers(sales, _seller_means(sales))


def _seller_means(sales: DataFrame) -> DataFrame:
    return sales.groupBy("employee_id", "region").agg(money_mean("amount").alias("employee_region_avg"))


def _against_peers(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Rank stored sales and add what ``sellers`` has for their employee_id and region.

    Sales of one region, category and amount share both ranks, so these are found once for all of
    them and the sales themselves are shuffled only once to get them.
    """
    money = as_money("amount")
    alike = ["region", "product_category", "amount"]
    kinds = stored_at(sales.groupBy(*alike).agg(F.sum("__times").alias("__sales")), work_dir(sales.sparkSession, "kinds_of_sales"))
    regional = with_value_rank(kinds, ["region"], "amount", "regional_rank", {
        "__rsum": F.sum(money * F.col(ROWS)), "__rcnt": F.sum(F.when(F.col("amount").isNotNull(), F.col(ROWS)))}, times="__sales")
    ranked = with_value_rank(regional, ["product_category"], "amount", "category_rank", source=kinds, times="__sales").select(
        *[F.col(c).alias(f"__{c}") for c in alike], "regional_rank", "category_rank",
        F.try_divide(_dec_to_double("__rsum"), F.col("__rcnt")).alias("regional_avg"))
    both = sales.join(ranked, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in alike])
    sellers = sellers.withColumnsRenamed({"employee_id": "__seller", "region": "__place"})
    return both.join(sellers, (F.col("employee_id") == F.col("__seller")) & F.col("region").eqNullSafe(F.col("__place"))).select(
        "sale_id", "employee_id", "employee_name", "region", "product_category", "amount",
        "regional_rank", "category_rank", "employee_region_avg", "regional_avg",
        (F.col("amount") - F.col("regional_avg")).alias("performance_vs_region"))


def top_sellers_by_region_of(raw_sale_records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best sellers by total amount in each region, ties kept."""
    sales = current_sales(raw_sale_records).where(
        F.col("employee_id").isNotNull() & F.col("amount").isNotNull())
    totals = sales.groupBy("region", "employee_id").agg(money_sum("amount").alias("total_amount"))
    top = top_k_with_ties(totals, ["region"], "total_amount", k, "seller_rank", salt_of="employee_id")
    return top.select("region", "employee_id", "total_amount", "seller_rank")


def top_sales_by_category_of(raw_sale_records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest current sales in each category, ties kept."""
    sales = current_sales(raw_sale_records).where(F.col("amount").isNotNull())
    top = top_k_with_ties(sales.select("product_category", "sale_id", "employee_id", "amount"),
                          ["product_category"], "amount", k, "sale_rank", salt_of="sale_id")
    return top.select("product_category", "sale_id", "employee_id", "amount", "sale_rank")


def seller_rank_in_department_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Rank of each seller's total in the department and share of the department total."""
    totals = join_sellers(_seller_totals(raw_sale_records), employees)
    totals = totals.withColumn("total_amount", _dec_to_double("__total"))
    ranked = ordered_columns(totals, ["department"], [desc("total_amount", nulls_last=True)],
                             [asc("employee_id")], rank="department_rank",
                             group_sum={"__dept": F.col("__total")})
    return ranked.select("employee_id", "department", "total_amount", "department_rank",
                         percent("__total", "__dept").alias("percent_of_department"))


def seller_vs_department_peers_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Each seller's total against the department's sellers: rank, mean, best and gap.

    The peer comparison of pay applied to sales: one ordered pass over seller totals per
    department gives the rank, and the department mean, best total and seller count ride
    along as group statistics of the same pass.
    """
    totals = join_sellers(_seller_totals(raw_sale_records), employees)
    totals = totals.withColumn("total_amount", _dec_to_double("__total"))
    ranked = ordered_columns(totals, ["department"], [desc("total_amount", nulls_last=True)],
                             [asc("employee_id")], rank="department_rank", group_rows="seller_count",
                             group_sum={"__dept": F.col("__total")},
                             group_count={"__priced": F.col("__total")},
                             group_max={"__best": F.col("__total")})
    best = _dec_to_double("__best")
    return ranked.select(
        "employee_id", "department", "total_amount", "department_rank", "seller_count",
        F.try_divide(_dec_to_double("__dept"), F.col("__priced")).alias("department_avg_total"),
        best.alias("department_best_total"),
        (best - F.col("total_amount")).alias("gap_to_best"),
        percent("total_amount", best).alias("percent_of_best"))


def sale_amount_quartiles_by_region_of(raw_sale_records: DataFrame, tiles: int = 4) -> DataFrame:
    """Quartile of each sale's amount within its region, quartile 1 the largest."""
    sales = current_sales(raw_sale_records).where(F.col("amount").isNotNull())
    out = ordered_columns(sales.select("sale_id", "region", "amount"), ["region"],
                          [desc("amount")], BY_SALE, ntile=(tiles, "amount_quartile"))
    return out.select("sale_id", "region", "amount", "amount_quartile")


# ---------------------------------------------------------------- summaries

def seller_sales_summary_of(raw_sale_records: DataFrame) -> DataFrame:
    """Sales count and amount statistics per seller id, unknown sellers included."""
    sales = current_sales(raw_sale_records).where(F.col("employee_id").isNotNull())
    return sales.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        money_sum("amount").alias("total_amount"),
        money_mean("amount").alias("average_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"))


def department_sales_summary_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Distinct sellers, sales, total and mean amount per department of joined sales."""
    joined = join_sellers(_seller_totals(raw_sale_records), employees)
    total = F.sum("__total").cast("double")
    return joined.groupBy("department").agg(
        F.count(F.lit(1)).alias("seller_count"),
        F.sum("__sales").alias("sale_count"),
        total.alias("total_amount"),
        F.try_divide(total, F.sum("__known")).alias("average_amount"))


def sales_to_salary_ratio_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Total current sales of each joined seller per unit of pay."""
    totals = join_sellers(_seller_totals(raw_sale_records), employees, ["salary"])
    return totals.withColumn("total_amount", _dec_to_double("__total")).select("employee_id", "salary", "total_amount",
                         ratio("total_amount", "salary").alias("sales_per_salary"))


# Product categories with a column of their own in the pivot.
PIVOT_CATEGORIES = ("Appliances", "Garden", "Stationery", "Lighting", "Software", "Apparel", "Kitchenware")


def region_category_pivot_of(raw_sale_records: DataFrame, categories: tuple[str, ...] = PIVOT_CATEGORIES) -> DataFrame:
    """Sales per region with a column per category, the rest in ``other_categories``.

    One more row, marked ``is_total``, holds the totals of all regions. Sales are summed once
    per region and category; the pivot works on those sums.
    """
    sums = current_sales(raw_sale_records).groupBy("region", "product_category").agg(F.sum(as_money("amount")).alias("__sum"))
    known = F.coalesce(F.col("product_category").isin(*categories), F.lit(False))
    columns = {c: F.col("product_category") == c for c in categories} | {"other_categories": ~known, "total_amount": F.lit(True)}
    return sums.rollup("region").agg(
        (F.grouping("region") == 1).alias("is_total"),
        *[F.sum(F.when(of, F.col("__sum"))).cast("double").alias(name) for name, of in columns.items()],
    ).select("is_total", "region", *columns)


def region_category_rollup_of(raw_sale_records: DataFrame) -> DataFrame:
    """Totals per (region, category), per region and overall, labelled by level."""
    sales = current_sales(raw_sale_records)
    rolled = sales.rollup("region", "product_category").agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("sale_count"),
        money_sum("amount").alias("total_amount"))
    level = (F.when(F.col("__gid") == 0, F.lit("detail"))
             .when(F.col("__gid") == 1, F.lit("region")).otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "region", "product_category", "sale_count",
                         "total_amount")


def daily_region_sales_of(raw_sale_records: DataFrame) -> DataFrame:
    """Daily count, amount and distinct sellers per region, dated current sales only."""
    sales = current_sales_of(raw_sale_records).where(F.col("sale_date").isNotNull())
    return sales.groupBy("sale_date", "region").agg(
        F.count(F.lit(1)).alias("sale_count"),
        money_sum("amount").alias("total_amount"),
        F.count_distinct("employee_id").alias("seller_count"))


def monthly_category_sales_of(raw_sale_records: DataFrame) -> DataFrame:
    """Monthly sales per category and the category's share of the month.

    The share is taken over the monthly aggregate, whose months hold one row per
    category value, so the window there is small.
    """
    sales = current_sales_of(raw_sale_records).where(F.col("sale_date").isNotNull())
    monthly = sales.groupBy(month_start("sale_date").alias("sale_month"), "product_category").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum(as_money("amount")).alias("__total"))
    month_total = F.sum("__total").over(Window.partitionBy("sale_month"))
    return monthly.select("sale_month", "product_category", "sale_count",
                          _dec_to_double("__total").alias("total_amount"),
                          percent("__total", month_total).alias("share_of_month"))


def seller_region_mix_of(raw_sale_records: DataFrame) -> DataFrame:
    """Each seller's sales per region and the region's share of the seller's total."""
    sales = current_sales(raw_sale_records).where(F.col("employee_id").isNotNull())
    mix = sales.groupBy("employee_id", "region").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum(as_money("amount")).alias("__total"))
    seller_total = F.sum("__total").over(Window.partitionBy("employee_id"))
    return mix.select("employee_id", "region", "sale_count",
                      _dec_to_double("__total").alias("total_amount"),
                      percent("__total", seller_total).alias("share_of_seller"))


def region_share_of_total_of(raw_sale_records: DataFrame) -> DataFrame:
    """Sales and amount per region and the region's percent of all current sales."""
    sales = current_sales(raw_sale_records)
    per_region = sales.groupBy("region").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum(as_money("amount")).alias("__total"))
    everything = F.sum("__total").over(Window.partitionBy())
    return per_region.select("region", "sale_count",
                             _dec_to_double("__total").alias("total_amount"),
                             percent("__total", everything).alias("percent_of_total"))


def _daily_region_amounts(raw_sale_records: DataFrame) -> DataFrame:
    sales = current_sales_of(raw_sale_records).where(
        F.col("region").isNotNull() & F.col("sale_date").isNotNull())
    return sales.groupBy("region", "sale_date").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum(as_money("amount")).alias("__daily"))


def region_daily_running_totals_of(raw_sale_records: DataFrame) -> DataFrame:
    """Daily amount per region and its running total through the period."""
    daily = _daily_region_amounts(raw_sale_records)
    w = (Window.partitionBy("region").orderBy("sale_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("region", "sale_date", "sale_count",
                        _dec_to_double("__daily").alias("daily_amount"),
                        _dec_to_double(F.sum("__daily").over(w)).alias("running_amount"))


def region_daily_moving_average_of(raw_sale_records: DataFrame, days: int = 7) -> DataFrame:
    """Daily amount per region and its mean over the last ``days`` days with sales."""
    daily = _daily_region_amounts(raw_sale_records)
    w = Window.partitionBy("region").orderBy("sale_date").rowsBetween(-(days - 1), Window.currentRow)
    mean = F.try_divide(F.sum("__daily").over(w).cast("double"), F.count("__daily").over(w))
    return daily.select("region", "sale_date", _dec_to_double("__daily").alias("daily_amount"),
                        mean.alias(f"moving_avg_{days}"))


def seller_monthly_growth_of(raw_sale_records: DataFrame) -> DataFrame:
    """Monthly amount per seller against the seller's previous month with sales."""
    sales = current_sales_of(raw_sale_records).where(
        F.col("employee_id").isNotNull() & F.col("sale_date").isNotNull())
    monthly = sales.groupBy("employee_id", month_start("sale_date").alias("sale_month")).agg(
        money_sum("amount").alias("monthly_amount"))
    prev = F.lag("monthly_amount").over(Window.partitionBy("employee_id").orderBy("sale_month"))
    out = monthly.withColumn("previous_month_amount", prev)
    return out.select("employee_id", "sale_month", "monthly_amount", "previous_month_amount",
                      (ratio(F.col("monthly_amount") - F.col("previous_month_amount"),
                             "previous_month_amount") * 100.0).alias("growth_percentage"))


def region_monthly_trend_of(raw_sale_records: DataFrame) -> DataFrame:
    """Monthly amount per region, its previous month with sales, direction and change."""
    sales = current_sales_of(raw_sale_records).where(
        F.col("region").isNotNull() & F.col("sale_date").isNotNull())
    monthly = sales.groupBy("region", month_start("sale_date").alias("sale_month")).agg(
        money_sum("amount").alias("monthly_amount"))
    prev = F.lag("monthly_amount").over(Window.partitionBy("region").orderBy("sale_month"))
    out = monthly.withColumn("previous_amount", prev)
    return out.select("region", "sale_month", "monthly_amount", "previous_amount",
                      trend_label("monthly_amount", "previous_amount", FIRST_MONTH).alias("trend"),
                      change_percentage("monthly_amount", "previous_amount").alias("change_percentage"))


# ---------------------------------------------------------------- validation and quality

QUARANTINE_REASONS = ["no_seller", "unknown_seller", "bad_date", "no_amount"]


def validate_sales(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    """Current sales with ``reason``: the first failed check, NULL when the sale is usable.

    The raw sale_date text is kept in ``raw_sale_date`` for the quarantine table.
    """
    sales = current_sales(raw_sale_records).withColumns({
        "raw_sale_date": F.col("sale_date"), "sale_date": parse_date("sale_date")})
    known = employee_keys(employees).withColumn("__known", F.lit(True))
    checked = sales.join(known, "employee_id", "left")
    reason = (F.when(F.col("employee_id").isNull(), F.lit("no_seller"))
              .when(F.col("__known").isNull(), F.lit("unknown_seller"))
              .when(F.col("sale_date").isNull(), F.lit("bad_date"))
              .when(F.col("amount").isNull(), F.lit("no_amount")))
    return checked.withColumn("reason", reason).drop("__known")


def sale_records_quarantine_of(employees: DataFrame, raw_sale_records: DataFrame) -> DataFrame:
    checked = validate_sales(employees, raw_sale_records)
    return checked.where(F.col("reason").isNotNull()).select(
        "sale_id", "employee_id", F.col("raw_sale_date").alias("sale_date"), "amount",
        "received_at", "reason")


SALE_METRICS = ["rows", "distinct_sale_ids", "repeated_rows", "corrected_sale_ids",
                "null_employee_id", "unknown_employee_id", "null_sale_date", "bad_sale_date",
                "null_amount", "nonpositive_amount", "null_region", "null_product_category",
                "late_rows"]


def sale_records_quality_report_of(employees: DataFrame, raw_sale_records: DataFrame,
                                   hours: int = 48) -> DataFrame:
    """Counts of each kind of dirt in the raw feed (repeats included), one row per metric.

    Counts of rows are summed where the rows are read. Only sale_id and received_at are
    shuffled and put in order, to count the distinct versions of each sale (equal (sale_id,
    received_at) rows are copies), and unknown sellers are looked up once each, not once per row.
    """
    raw = raw_sale_records
    parsed = parse_date("sale_date")
    deadline = parsed.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hours))
    row_flags = {
        "null_employee_id": F.col("employee_id").isNull(),
        "null_sale_date": F.col("sale_date").isNull(),
        "bad_sale_date": is_bad_date("sale_date"),
        "null_amount": F.col("amount").isNull(),
        "nonpositive_amount": F.col("amount") <= 0,
        "null_region": F.col("region").isNull(),
        "null_product_category": F.col("product_category").isNull(),
        "late_rows": parsed.isNotNull() & (F.col("received_at") > deadline),
    }
    rows = raw.agg(F.count(F.lit(1)).alias("rows"), *[count_where(cond).alias(name) for name, cond in row_flags.items()])
    by_arrival = Window.partitionBy("sale_id").orderBy(F.col("received_at").asc_nulls_last())
    messages = raw.select("sale_id", F.row_number().over(by_arrival).alias("__message"), F.dense_rank().over(by_arrival).alias("__version"),
                          (F.col("received_at").isNotNull() & ~F.col("received_at").eqNullSafe(F.lag("received_at").over(by_arrival))).alias("__new"))
    sales = messages.agg(count_where(F.col("__message") == 1).alias("distinct_sale_ids"), count_where(F.col("__new")).alias("__versions"),
                         count_where(F.col("__new") & (F.col("__version") == 2)).alias("corrected_sale_ids"))
    unknown = (raw.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(F.count(F.lit(1)).alias("__rows"))
               .join(employee_keys(employees), "employee_id", "left_anti")
               .agg(F.coalesce(F.sum("__rows"), F.lit(0)).alias("unknown_employee_id")))
    row = rows.crossJoin(sales).crossJoin(unknown).withColumn("repeated_rows", F.col("rows") - F.col("__versions"))
    return metrics_table(row, SALE_METRICS)


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def _emp(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_employees(spark, data_dir)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "sale_records")


def load_sale_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale message, repeats included, sale_date parsed strictly."""
    return type_sale_records(_raw(spark, data_dir))


def sales_with_known_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_with_known_amount_of(_raw(spark, data_dir))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_sales_of(_emp(spark, data_dir), _raw(spark, data_dir))


def employee_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_sales_of(_emp(spark, data_dir), _raw(spark, data_dir))


def late_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_sales_report_of(_raw(spark, data_dir))


def sales_before_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_before_hire_of(_emp(spark, data_dir), _raw(spark, data_dir))


def days_to_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_to_first_sale_of(_emp(spark, data_dir), _raw(spark, data_dir))


def sales_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_running_totals_of(_emp(spark, data_dir), _raw(spark, data_dir))


def seller_momentum(spark: SparkSession, data_dir: str, short: int = 3, long: int = 30) -> DataFrame:
    return seller_momentum_of(_raw(spark, data_dir), short, long)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_trend_of(_emp(spark, data_dir), _raw(spark, data_dir))


def sales_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_trend_summary_of(_emp(spark, data_dir), _raw(spark, data_dir))


def seller_growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_growth_streaks_of(_emp(spark, data_dir), _raw(spark, data_dir))


def seller_first_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_first_last_sale_of(_raw(spark, data_dir))


def seller_days_between_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_days_between_sales_of(_raw(spark, data_dir))


def sales_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_performance_of(_emp(spark, data_dir), _raw(spark, data_dir))


def top_sellers_by_region(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_sellers_by_region_of(_raw(spark, data_dir), k)


def top_sales_by_category(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_sales_by_category_of(_raw(spark, data_dir), k)


def seller_rank_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_rank_in_department_of(_emp(spark, data_dir), _raw(spark, data_dir))


def seller_vs_department_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_vs_department_peers_of(_emp(spark, data_dir), _raw(spark, data_dir))


def sale_amount_quartiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_amount_quartiles_by_region_of(_raw(spark, data_dir))


def seller_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_sales_summary_of(_raw(spark, data_dir))


def department_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_sales_summary_of(_emp(spark, data_dir), _raw(spark, data_dir))


def sales_to_salary_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_to_salary_ratio_of(_emp(spark, data_dir), _raw(spark, data_dir))


def region_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_category_rollup_of(_raw(spark, data_dir))


def daily_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_region_sales_of(_raw(spark, data_dir))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_category_sales_of(_raw(spark, data_dir))


def seller_region_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_region_mix_of(_raw(spark, data_dir))


def region_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_share_of_total_of(_raw(spark, data_dir))


def region_daily_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_daily_running_totals_of(_raw(spark, data_dir))


def region_daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_daily_moving_average_of(_raw(spark, data_dir))


def seller_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_monthly_growth_of(_raw(spark, data_dir))


def region_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_monthly_trend_of(_raw(spark, data_dir))


def sale_records_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_records_quality_report_of(_emp(spark, data_dir), _raw(spark, data_dir))


def region_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_category_pivot_of(read_raw(spark, data_dir, "sale_records"))
