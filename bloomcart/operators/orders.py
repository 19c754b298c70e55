"""Checkout and order jobs: repricing, totals, stock allocation, numbering, order listings, and
the replay of browser carts and favourites.

Requests are priced with joins against the catalog, never one at a time. Stock allocation keeps
the sequential "first come, first served, all lines or none" rule but decides requests in
rounds of window sums per product (see ``allocate_stock``).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bloomcart.functions.money import shipping_fee
from bloomcart.functions.text import blank_to_null, contains_like_ci, js_trim, utc_text, utf16_len, utf16_prefix
from bloomcart.operators.ordering import page_of, with_position
from bloomcart.session import scratch_path

ARRIVAL = ["ts", "request_id"]


# ---------------------------------------------------------------- pricing

def price_order_lines(valid_requests: DataFrame, products: DataFrame) -> DataFrame:
    """One row per requested item of valid requests, repriced from the catalog.

    Each line gets its first failure ('unavailable', 'on_request', 'out_of_stock' against the
    opening stock), and every line of a request carries the failure of its lowest failing line."""
    lines = valid_requests.select("request_id", F.posexplode("items").alias("line_no", "item")).select(
        "request_id", F.col("line_no").cast("int"), F.col("item.productId").alias("product_id"),
        F.col("item.quantity").alias("quantity"))
    cat = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                          F.col("price_cents").alias("unit_cents"), "stock", "is_active", "is_addon")
    j = lines.join(cat, "product_id", "left")
    failure = (F.when(F.col("is_active").isNull() | ~F.col("is_active"), F.lit("unavailable"))
               .when(~F.col("is_addon") & (F.col("unit_cents") == 0), F.lit("on_request"))
               .when(~F.col("is_addon") & (F.col("stock") < F.col("quantity")), F.lit("out_of_stock")))
    j = j.withColumn("failure", failure)
    first_fail = F.min(F.when(F.col("failure").isNotNull(), F.struct("line_no", "failure"))).over(
        Window.partitionBy("request_id"))
    return j.select(
        "request_id", "line_no", "product_id", "product_name", "unit_cents", "quantity",
        (F.col("unit_cents") * F.col("quantity")).cast("bigint").alias("line_cents"),
        "failure", first_fail["failure"].alias("order_failure"), "is_addon")


def order_totals(priced_lines: DataFrame) -> DataFrame:
    """Subtotal, shipping and total of every request whose lines all price."""
    ok = priced_lines.filter(F.col("order_failure").isNull())
    t = ok.groupBy("request_id").agg(F.sum("line_cents").cast("bigint").alias("subtotal_cents"))
    return t.select("request_id", "subtotal_cents", shipping_fee("subtotal_cents").alias("shipping_cents"),
                    (F.col("subtotal_cents") + shipping_fee("subtotal_cents")).alias("total_cents"))


# ---------------------------------------------------------------- stock allocation

def stock_demand(priced_lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Demand per (request, product): summed quantities of non-add-on lines of priceable requests,
    with the request's arrival time."""
    ok = priced_lines.filter(F.col("order_failure").isNull() & ~F.col("is_addon"))
    d = ok.groupBy("request_id", "product_id").agg(F.sum("quantity").cast("bigint").alias("qty"))
    return d.join(requests.select(*ARRIVAL), "request_id")


def running_before(df: DataFrame, key: str, order: list[str], values: dict[str, Column],
                   slice_col: str = "_slice") -> DataFrame:
    """For each name in ``values``, the sum of that value over earlier rows (by ``order``) with
    the same ``key``, 0 for the first.

    ``slice_col`` labels range slices of (key, *order) in order. Sums run inside each
    (slice, key) group, then the totals of earlier slices of the key are added, so one key's
    rows never need to meet in one task."""
    w_local = Window.partitionBy(slice_col, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.select("*", *[F.coalesce(F.sum(v).over(w_local), F.lit(0)).alias(f"_loc{name}")
                             for name, v in values.items()])
    totals = df.groupBy(slice_col, key).agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(f"_tot{name}")
                                              for name, v in values.items()])
    w_off = Window.partitionBy(key).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(slice_col, key, *[F.coalesce(F.sum(f"_tot{name}").over(w_off), F.lit(0)).alias(f"_off{name}")
                                              for name in values])
    j = local.join(offsets, [slice_col, key])
    return j.select(*df.columns, *[(F.col(f"_loc{name}") + F.col(f"_off{name}")).alias(name) for name in values])


def allocate_stock(priced_lines: DataFrame, requests: DataFrame,
                   products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accept priceable requests in arrival order, all lines or none, against opening stock.

    Returns ``(decisions, remaining)``: one row per priceable request (request_id, accepted) and
    one row per product (product_id, stock, allocated, remaining).

    The result equals the sequential rule, but requests are decided in rounds. A request is
    rejected when a line alone exceeds the stock left, and accepted when every line still fits
    after all earlier undecided demand for its product; what accepted requests take leaves the
    stock before the next round. Taking it early is safe: a later request is only accepted when
    all undecided demand before it fits too. The earliest undecided request is always decided, so
    the rounds end. For one product alone they are at most as many as there are different
    quantities, since each rejection leaves less stock than the rejected line asked for.

    Running sums are segmented by range slices of (product, arrival) (see ``running_before``), so
    a product with a large share of all demand is summed by many tasks. Every round is written to
    the shared checkpoint folder and only undecided demand goes on to the next."""
    spark = priced_lines.sparkSession
    rounds = scratch_path(spark, "allocation")
    stock = products.select(F.col("id").alias("product_id"), F.col("stock").cast("bigint").alias("stock"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Slices are pinned: their bounds are sampled, and they keep the order even after rows are dropped.
    demand = stock_demand(priced_lines, requests).join(stock, "product_id").repartitionByRange(
        n, "product_id", *ARRIVAL).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    of_request = Window.partitionBy("request_id")
    fits = F.col("_earlier") + F.col("qty") <= F.col("stock")
    verdict = (F.when(F.bool_or(F.col("qty") > F.col("stock")).over(of_request), F.lit(False))
               .when(F.bool_and(fits).over(of_request), F.lit(True)))
    undecided = demand
    for i in count(1):
        judged = running_before(undecided, "product_id", ARRIVAL, {"_earlier": F.col("qty")}).withColumn(
            "accepted", verdict).drop("_earlier")
        judged.write.parquet(f"{rounds}/round={i}")
        judged = spark.read.schema(judged.schema).parquet(f"{rounds}/round={i}")
        rest = judged.where("accepted is null").drop("accepted")
        if rest.isEmpty():
            break
        taken = judged.where("accepted").groupBy("product_id").agg(F.sum("qty").alias("_taken"))
        undecided = rest.join(taken, "product_id", "left").withColumn(
            "stock", F.col("stock") - F.coalesce("_taken", F.lit(0))).select(*demand.columns)
    decided = spark.read.schema(judged.schema).parquet(rounds).where("accepted is not null").select(
        "request_id", "accepted").distinct()
    priceable = priced_lines.where("order_failure is null").select("request_id").distinct()
    decisions = priceable.join(decided, "request_id", "left").select(
        "request_id", F.coalesce("accepted", F.lit(True)).alias("accepted")).checkpoint(eager=True)

    allocated = demand.join(decisions.filter("accepted"), "request_id", "left_semi").groupBy(
        "product_id").agg(F.sum("qty").alias("allocated"))
    remaining = stock.join(allocated, "product_id", "left").select(
        "product_id", "stock", F.coalesce("allocated", F.lit(0)).cast("bigint").alias("allocated"),
        (F.col("stock") - F.coalesce("allocated", F.lit(0))).cast("bigint").alias("remaining"))
    return decisions, remaining


def with_stock(products: DataFrame, positions: DataFrame) -> DataFrame:
    """Products with the stock of ``positions`` (product_id, stock)."""
    stock = positions.select(F.col("product_id").alias("id"), F.col("stock").cast("int"))
    return products.drop("stock").join(stock, "id").select(*products.columns)


# ---------------------------------------------------------------- order rows

def order_number(ts: Column, seq: Column, request_id: Column, salt: str) -> Column:
    """'CMD-' + UTC date + '-' + sequence (at least 4 digits, never cut) + '-' + 4 hex digits of
    SHA-256 of '<request_id>:<salt>'."""
    return F.concat(F.lit("CMD-"), utc_text(ts, "yyyyMMdd"), F.lit("-"),
                    F.format_string("%04d", seq), F.lit("-"),
                    F.substring(F.sha2(F.concat(request_id.cast("string"), F.lit(":" + salt)), 256), 1, 4))


def order_id(request_id: Column, salt: str) -> Column:
    """Deterministic UUID-shaped id, so a rerun of the same batch writes the same orders."""
    h = F.sha2(F.concat(F.lit("order:"), request_id.cast("string"), F.lit(":" + salt)), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def build_orders(accepted_requests: DataFrame, totals: DataFrame, sequence_start: int = 1,
                 salt: str = "") -> DataFrame:
    """Stored order rows for accepted requests, numbered in arrival order from ``sequence_start``.

    Fields are trimmed and blanks become NULL; billing defaults to 'person'; company fields
    stay NULL unless billing is 'company' (tax id upper-cased); status starts 'pending'."""
    numbered = with_position(accepted_requests, [F.col("ts").asc(), F.col("request_id").asc()], "_n")
    billing = F.coalesce(blank_to_null("billingType"), F.lit("person"))
    company = billing == "company"
    o = numbered.join(totals, "request_id")
    return o.select(
        "request_id",
        order_id(F.col("request_id"), salt).alias("id"),
        order_number(F.col("ts"), F.col("_n") - 1 + sequence_start, F.col("request_id"), salt).alias("order_number"),
        js_trim("customer.name").alias("customer_name"), js_trim("customer.email").alias("customer_email"),
        js_trim("customer.phone").alias("customer_phone"), js_trim("shipping.county").alias("ship_county"),
        js_trim("shipping.city").alias("ship_city"), js_trim("shipping.address").alias("ship_address"),
        blank_to_null("shipping.postcode").alias("ship_postcode"), blank_to_null("notes").alias("notes"),
        blank_to_null("giftMessage").alias("gift_message"),
        F.to_date(blank_to_null("deliveryDate")).alias("delivery_date"),
        blank_to_null("deliverySlot").alias("delivery_slot"),
        js_trim("paymentMethod").alias("payment_method"), F.lit("pending").alias("status"),
        billing.alias("billing_type"),
        F.when(company, blank_to_null("company.name")).alias("company_name"),
        F.when(company, F.upper(blank_to_null("company.cui"))).alias("company_cui"),
        F.when(company, blank_to_null("company.regCom")).alias("company_reg_com"),
        F.when(company, blank_to_null("company.address")).alias("company_address"),
        "subtotal_cents", "shipping_cents", "total_cents",
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))


def order_items(orders: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Order item rows (name and price frozen at order time) of the built orders."""
    lines = priced_lines.join(orders.select("request_id", F.col("id").alias("order_id")), "request_id")
    return lines.select(
        (F.col("request_id") * 100 + F.col("line_no")).cast("bigint").alias("id"), "order_id",
        "product_id", "product_name", "unit_cents", "quantity", "line_cents")


# ---------------------------------------------------------------- order views

LINE_STRUCT = "struct<product_id:bigint,product_name:string,unit_cents:bigint,quantity:int,line_cents:bigint>"


def order_details(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every stored order as one nested record with its lines in line-id order."""
    lines = order_lines.groupBy(F.col("order_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct(
        "id", "product_id", "product_name", "unit_cents", "quantity", "line_cents"))).alias("_l"))
    o = shop_orders.join(lines, "id", "left")
    as_line = F.transform(F.coalesce("_l", F.array()), lambda x: F.struct(
        x["product_id"].alias("product_id"), x["product_name"].alias("product_name"),
        x["unit_cents"].alias("unit_cents"), x["quantity"].alias("quantity"),
        x["line_cents"].alias("line_cents")))
    return o.select(F.col("id").alias("order_id"), "order_number", "status", "payment_method",
                    "total_cents", "created_at", as_line.cast(f"array<{LINE_STRUCT}>").alias("lines"))


def list_orders(shop_orders: DataFrame, order_lines: DataFrame, status: str | None = None,
                q: str | None = None, page: int = 1, page_size: int = 50) -> DataFrame:
    """Back-office order list, newest first, paged; units are summed only for the page's orders."""
    page_size = min(max(page_size, 1), 100)
    o = shop_orders
    if status:
        o = o.filter(F.col("status") == status)
    if q:
        o = o.filter(contains_like_ci("order_number", q) | contains_like_ci("customer_name", q) |
                     contains_like_ci("customer_email", q))
    pg = page_of(o.select("id", "order_number", "total_cents", "created_at"),
                 [F.col("created_at").desc(), F.col("id").asc()], page, page_size)
    # The page holds at most 100 orders, so it is a bounded broadcast side.
    units = order_lines.join(F.broadcast(pg.select(F.col("id").alias("order_id"))), "order_id", "left_semi") \
        .groupBy(F.col("order_id").alias("id")).agg(F.sum("quantity").alias("_u"))
    return pg.join(units, "id", "left").select(
        "position", "id", "order_number", F.coalesce("_u", F.lit(0)).cast("bigint").alias("units"),
        "total_cents", "total")


def message_snippet(message: str = "message", n: int = 50) -> Column:
    """First ``n`` UTF-16 units plus an ellipsis when longer; a dash when empty."""
    m = F.coalesce(F.col(message), F.lit(""))
    return (F.when(m == "", F.lit("—"))
            .when(utf16_len(m) > n, F.concat(utf16_prefix(m, n), F.lit("…")))
            .otherwise(m))


def list_leads(leads: DataFrame, status: str | None = "new", page: int = 1, page_size: int = 50) -> DataFrame:
    """Back-office lead list by status, newest first, paged, with a message snippet."""
    page_size = min(max(page_size, 1), 100)
    lv = leads if status is None else leads.filter(F.col("status") == status)
    pg = page_of(lv, [F.col("created_at").desc(), F.col("request_id").desc()], page, page_size)
    return pg.select("position", "request_id", "name", message_snippet().alias("snippet"), "total")


# ---------------------------------------------------------------- browser carts

def _dedupe_visits(visitor_events: DataFrame) -> DataFrame:
    return visitor_events.dropDuplicates(["visitor_id", "seq"])


CART_STATE = "struct<present:boolean,qty:int,price:bigint,stock:int,addon:boolean>"


def _cart_step(s: Column, e: Column) -> Column:
    """One cart action applied to the state of one (cart, product) line."""
    addon = F.coalesce(e["is_addon"], F.lit(False))
    price = F.coalesce(e["price_cents"], F.lit(0)).cast("bigint")
    add_cap = F.when(e["stock"].isNotNull() & ~addon, F.greatest(F.lit(1), e["stock"])).otherwise(F.lit(99))
    line_cap = F.when(s["stock"].isNotNull() & ~s["addon"], F.greatest(F.lit(1), s["stock"])).otherwise(F.lit(99))
    qty = F.coalesce(e["qty"], F.lit(1))
    after_add = (F.when(~addon & (price == 0), s)
                 .when(s["present"], s.withField("qty", F.least(add_cap, s["qty"] + qty)))
                 .otherwise(F.struct(F.lit(True).alias("present"), F.least(add_cap, qty).alias("qty"),
                                     price.alias("price"), e["stock"].alias("stock"), addon.alias("addon"))))

    def set_to(q: Column) -> Column:
        q0 = F.coalesce(q, F.lit(0))
        return (F.when(~s["present"], s)
                .when(q0 <= 0, s.withField("present", F.lit(False)))
                .otherwise(s.withField("qty", F.least(line_cap, q0))))

    return (F.when(e["action"] == "add", after_add)
            .when(e["action"] == "set", set_to(e["qty"]))
            .when(e["action"] == "change", set_to(s["qty"] + F.coalesce(e["qty"], F.lit(0))))
            .when(e["action"] == "remove", s.withField("present", F.lit(False)))
            .otherwise(s))


def replay_carts(visitor_events: DataFrame) -> DataFrame:
    """Final cart lines per visitor, with item count and subtotal of the cart.

    Actions after the visitor's last 'clear' are folded per (visitor, product) in seq order;
    each line's fold is independent of the others, so the work spreads over all lines."""
    ev = _dedupe_visits(visitor_events).filter(F.col("action") != "fav")
    last_clear = ev.filter(F.col("action") == "clear").groupBy("visitor_id").agg(F.max("seq").alias("_clear"))
    ev = ev.filter(F.col("product_id").isNotNull()).join(last_clear, "visitor_id", "left").filter(
        F.col("_clear").isNull() | (F.col("seq") > F.col("_clear")))
    grouped = ev.groupBy("visitor_id", "product_id").agg(F.array_sort(F.collect_list(F.struct(
        "seq", "action", "qty", "price_cents", "stock", "is_addon"))).alias("_ev"))
    init = F.struct(F.lit(False).alias("present"), F.lit(0).alias("qty"), F.lit(0).cast("bigint").alias("price"),
                    F.lit(None).cast("int").alias("stock"), F.lit(False).alias("addon"))
    folded = grouped.select("visitor_id", "product_id", F.aggregate("_ev", init, _cart_step).alias("_s"))
    lines = folded.filter(F.col("_s.present")).select(
        "visitor_id", "product_id", F.col("_s.qty").alias("qty"), F.col("_s.price").alias("price_cents"),
        (F.col("_s.qty") * F.col("_s.price")).cast("bigint").alias("line_cents"))
    w = Window.partitionBy("visitor_id")
    return lines.select("*", F.sum("qty").over(w).cast("bigint").alias("items"),
                        F.sum("line_cents").over(w).cast("bigint").alias("subtotal_cents"))


def replay_favorites(visitor_events: DataFrame) -> DataFrame:
    """Current favourites: pairs toggled an odd number of times."""
    f = _dedupe_visits(visitor_events).filter((F.col("action") == "fav") & F.col("product_id").isNotNull())
    return f.groupBy("visitor_id", "product_id").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") % 2 == 1).select("visitor_id", "product_id")


HELIUM_PREFIX = "addon-heliu"


def expand_addon_lines(purchases: DataFrame, offered: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines of purchases (visitor_id, seq, product_id, qty) with all offered extras:
    the product line (line_no 0), then each extra in offer rank: helium once per unit bought,
    other extras once. A product that offers itself adds no line. Quantities below 1 make no lines."""
    p = purchases.filter(F.col("qty") >= 1)
    main = p.select("visitor_id", "seq", F.lit(0).alias("line_no"), "product_id",
                    F.col("qty").cast("int").alias("quantity"))
    # Extras are few and shared by all products: mark them on the offers, before purchases multiply the rows.
    helium = products.filter(F.col("slug").startswith(HELIUM_PREFIX)).select(
        F.col("id").alias("addon_id"), F.lit(True).alias("_helium"))
    extras = offered.where("addon_id != product_id").join(helium, "addon_id", "left").withColumn(
        "line_no", F.row_number().over(Window.partitionBy("product_id").orderBy("rank")))
    extra_lines = p.join(extras, "product_id").select(
        "visitor_id", "seq", "line_no", F.col("addon_id").alias("product_id"),
        F.when(F.col("_helium"), F.col("qty")).otherwise(F.lit(1)).cast("int").alias("quantity"))
    return main.unionByName(extra_lines)
