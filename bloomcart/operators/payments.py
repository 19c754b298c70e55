"""Payments and order status: notification parsing, reconciliation with stored totals, the
per-order replay of payment and back-office events, restocks, charge requests and the queue
of customer, mailbox and chat messages.

Order state is a fold: guards make event order matter, so the latest event alone is not
enough. Events of one order are gathered in arrival order and folded with Spark's
``aggregate`` higher-order function, which stays on the JVM. An order with very many events is cut into
slices: what a slice does to an order depends only on the few states that guards tell apart, so the slices' effects
are found in parallel and then put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bloomcart.functions.money import cents_to_lei, lei_to_cents_half_up, ro_price_label
from bloomcart.functions.text import js_trim, to_number
from bloomcart.operators.ordering import with_position
from bloomcart.session import checkpoint_root

# Processor status codes by outcome; any other code, or none, is a failure.
PAID_CODES = (3, 5)
REFUNDED_CODES = (8, 10, 17)
PENDING_CODES = (1, 2, 6, 7, 13, 14, 15)
MAX_ORDER_NUMBER = 64
RESTOCK_STATUSES = ("cancelled", "refunded")

NOTIFICATION_SCHEMA = ("struct<order:struct<orderID:string>,"
                       "payment:struct<ntpID:string,status:string,amount:string>>")


# ---------------------------------------------------------------- notifications

def parse_notifications(payment_log: DataFrame) -> DataFrame:
    """Typed notifications, without de-duplication (stream-safe)."""
    # Read as the only element of a list, a body with text after its object is malformed as a whole.
    bodies = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"array<{NOTIFICATION_SCHEMA}>",
                         {"allowSingleQuotes": "false"})
    b = F.when(F.size(bodies) == 1, bodies[0])
    order_id = b["order"]["orderID"]
    number = F.substring_index(order_id, "_", 1)
    code = to_number(b["payment"]["status"])
    code = F.when(code == F.floor(code), code.try_cast("int"))
    amount_text = b["payment"]["amount"]
    amount = to_number(amount_text)
    outcome = (F.when(code.isin(*PAID_CODES), F.lit("paid"))
               .when(code.isin(*REFUNDED_CODES), F.lit("refunded"))
               .when(code.isin(*PENDING_CODES), F.lit("pending"))
               .otherwise(F.lit("failed")))
    return payment_log.select(
        "event_id", "ts", number.alias("order_number"), b["payment"]["ntpID"].alias("payment_ref"),
        code.alias("code"), outcome.alias("outcome"), amount_text.isNotNull().alias("amount_given"),
        lei_to_cents_half_up(amount).alias("amount_cents"),
        F.coalesce(F.length(number).between(1, MAX_ORDER_NUMBER), F.lit(False)).alias("accepted"))


def parse_payment_events(payment_log: DataFrame) -> DataFrame:
    """One typed event per distinct event id (repeats under new ids stay separate)."""
    return parse_notifications(payment_log.dropDuplicates(["event_id"]))


def reconcile(events: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Result of every accepted 'paid' event: unknown_order, no_amount, matched or mismatch."""
    paid = events.filter(F.col("accepted") & (F.col("outcome") == "paid"))
    totals = shop_orders.select("order_number", "total_cents")
    j = paid.join(totals, "order_number", "left")
    result = (F.when(F.col("total_cents").isNull(), F.lit("unknown_order"))
              .when(~F.col("amount_given"), F.lit("no_amount"))
              .when(F.coalesce(F.col("amount_cents") == F.col("total_cents"), F.lit(False)), F.lit("matched"))
              .otherwise(F.lit("mismatch")))
    return j.select("event_id", "order_number", "amount_cents", "total_cents", result.alias("result"))


def reconcile_payments(payment_log: DataFrame, shop_orders: DataFrame) -> DataFrame:
    return reconcile(parse_payment_events(payment_log), shop_orders)


# ---------------------------------------------------------------- order status replay

def order_events(payment_log: DataFrame, admin_events: DataFrame, shop_orders: DataFrame,
                 valid_admin: DataFrame) -> DataFrame:
    """Events that may change orders, keyed by order id: accepted notifications of known orders
    that reconciliation does not call a mismatch, and valid back-office edits of known orders."""
    parsed = parse_payment_events(payment_log).filter("accepted")
    mismatched = reconcile(parsed, shop_orders).filter(F.col("result") == "mismatch").select("event_id")
    ids = shop_orders.select(F.col("id").alias("order_id"), "order_number")
    pay = parsed.join(mismatched, "event_id", "left_anti").join(ids, "order_number").select(
        "order_id", "event_id", "ts", F.lit("payment").alias("source"), F.col("outcome").alias("kind"),
        "payment_ref", F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("awb"))
    adm = admin_events.dropDuplicates(["event_id"]).select("event_id", "ts", "order_id").join(
        valid_admin.filter("valid"), "event_id").join(ids.select("order_id"), "order_id").select(
        "order_id", "event_id", "ts", F.lit("admin").alias("source"), F.lit("admin").alias("kind"),
        F.lit(None).cast("string").alias("payment_ref"), "status", "awb")
    return pay.unionByName(adm)


STATE = ("struct<status:string,paid_at:timestamp,payment_ref:string,awb:string,restocks:int,"
         "out:array<struct<event_id:bigint,source:string,from_status:string,to_status:string,restock:boolean>>>")


SLICE_EVENTS = 4096  # events of one order that are folded together
EVENT_FIELDS = ("ts", "event_id", "source", "kind", "payment_ref", "status", "awb")

# Stand for the status, reference or AWB, and the payment time, that an order had before a slice.
AS_BEFORE, PAID_BEFORE_MICROS = "\0", -1
# Guards only tell these states apart; any other status takes the place of AS_BEFORE.
GUARDED = ("pending", *RESTOCK_STATUSES, AS_BEFORE)


def _status_step(method: Column, log: bool = True):
    """Fold step applying one event to an order's state and, with ``log``, logging it when it applied."""

    def step(s: Column, e: Column) -> Column:
        st = s["status"]
        kind = e["kind"]
        new_ref = F.coalesce(e["payment_ref"], s["payment_ref"])
        # Payment outcomes, each behind its guard.
        paid_ok = (kind == "paid") & (st == "pending")
        failed_ok = (kind == "failed") & (st == "pending") & (method == "card")
        refund_ok = (kind == "refunded") & (st != "refunded")
        # Back-office edit: a status always applies, an AWB sets or clears.
        adm = kind == "admin"
        adm_status = F.coalesce(e["status"], st)
        adm_restock = adm & e["status"].isin(*RESTOCK_STATUSES) & ~st.isin(*RESTOCK_STATUSES)
        adm_paid_at = F.when(adm & (e["status"] == "paid") & s["paid_at"].isNull(), e["ts"]).otherwise(s["paid_at"])
        adm_awb = F.when(e["awb"].isNull(), s["awb"]).when(e["awb"] == "", F.lit(None)).otherwise(e["awb"])

        status = (F.when(paid_ok, F.lit("paid")).when(failed_ok, F.lit("cancelled"))
                  .when(refund_ok, F.lit("refunded")).when(adm, adm_status).otherwise(st))
        paid_at = F.when(paid_ok, e["ts"]).when(adm, adm_paid_at).otherwise(s["paid_at"])
        ref = F.when(paid_ok | refund_ok, new_ref).otherwise(s["payment_ref"])
        awb = F.when(adm, adm_awb).otherwise(s["awb"])
        restock = failed_ok | refund_ok | F.coalesce(adm_restock, F.lit(False))
        changed = (~status.eqNullSafe(st) | ~paid_at.eqNullSafe(s["paid_at"]) |
                   ~ref.eqNullSafe(s["payment_ref"]) | ~awb.eqNullSafe(s["awb"]) | restock)
        entry = F.struct(e["event_id"].alias("event_id"), e["source"].alias("source"), st.alias("from_status"),
                         status.alias("to_status"), restock.alias("restock"))
        out = F.when(changed, F.concat(s["out"], F.array(entry))).otherwise(s["out"]) if log else s["out"]
        return F.struct(status.alias("status"), paid_at.alias("paid_at"), ref.alias("payment_ref"),
                        awb.alias("awb"), (s["restocks"] + restock.cast("int")).alias("restocks"),
                        out.alias("out"))

    return step


def _state(status: Column, paid_at: Column, payment_ref: Column, awb: Column, restocks: Column | None = None) -> Column:
    return F.struct(status.alias("status"), paid_at.alias("paid_at"), payment_ref.alias("payment_ref"), awb.alias("awb"),
                    (F.lit(0) if restocks is None else restocks).alias("restocks"), F.array().alias("out")).cast(STATE)


def _after_slice(before: Column, effects: Column) -> Column:
    """The state after a slice with these ``effects``, one for each guarded status, without and with a payment time."""
    row = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, GUARDED)), before["status"]), F.lit(0)), F.lit(len(GUARDED)))
    effect = F.element_at(effects, (2 * row - F.when(before["paid_at"].isNull(), 1).otherwise(0)).cast("int"))

    def text(name: str) -> Column:
        return F.when(effect[name] == AS_BEFORE, before[name]).otherwise(effect[name])

    paid_at = F.when(F.unix_micros(effect["paid_at"]) == PAID_BEFORE_MICROS, before["paid_at"]).otherwise(effect["paid_at"])
    return _state(text("status"), paid_at, text("payment_ref"), text("awb"), before["restocks"] + effect["restocks"])


def _busy_orders(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Slices of the events of orders with very many, each with the order's state before it (``first``)."""
    order = [F.col(c) for c in ("order_id", "ts", "event_id", "source")]
    slices = with_position(events, order, "_at").groupBy("order_id", F.floor(F.col("_at") / SLICE_EVENTS).alias("slice")).agg(
        F.array_sort(F.collect_list(F.struct(*EVENT_FIELDS))).alias("events")).join(stored, "order_id")
    kept, paid = F.lit(AS_BEFORE), F.timestamp_micros(F.lit(PAID_BEFORE_MICROS))
    starts = F.array(*[_state(F.lit(status), at, kept, kept) for status in GUARDED for at in (F.lit(None).cast("timestamp"), paid)])
    effects = slices.select("order_id", "first", "slice", F.transform(starts, lambda start: F.aggregate(
        "events", start, _status_step(F.col("payment_method"), log=False))).alias("effects"))
    chained = effects.groupBy("order_id").agg(F.first("first").alias("first"), F.array_sort(F.collect_list(F.struct("slice", "effects"))).alias("all"))
    # Each step adds the state before a slice to the list and carries on the one after it.
    listed = F.aggregate("all", F.struct(F.col("first").alias("now"), F.array().cast(f"array<struct<slice:bigint,first:{STATE}>>").alias("befores")),
                         lambda acc, x: F.struct(_after_slice(acc["now"], x["effects"]).alias("now"), F.concat(
                             acc["befores"], F.array(F.struct(x["slice"].alias("slice"), acc["now"].alias("first")))).alias("befores")))
    befores = chained.select("order_id", F.element_at("all", -1)["slice"].alias("final"), F.explode(listed["befores"]).alias("b"))
    return slices.drop("first").join(befores.select("order_id", "final", "b.*"), ["order_id", "slice"]).select(
        "order_id", "payment_method", "first", "events", (F.col("slice") == F.col("final")).alias("last"))


def replay_orders(shop_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Fold each order's events in arrival order (ts, event_id) from its stored state.

    Returns one row per stored order with the state and the ``out`` list of applied events; an order with more than
    SLICE_EVENTS events has one row per slice, of which the ``last`` holds its final state."""
    checkpoint_root(shop_orders.sparkSession)
    events = events.select("order_id", *EVENT_FIELDS).checkpoint(eager=True)
    stored = shop_orders.select(F.col("id").alias("order_id"), "payment_method", _state(
        *[F.col(c) for c in ("status", "paid_at", "payment_ref", "awb")]).alias("first"))
    busy = events.groupBy("order_id").count().where(F.col("count") > SLICE_EVENTS).select("order_id").checkpoint(eager=True)
    some_busy = not busy.isEmpty()
    calm = events.join(busy, "order_id", "left_anti") if some_busy else events
    rows = (stored.join(busy, "order_id", "left_anti") if some_busy else stored).join(
        calm.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct(*EVENT_FIELDS))).alias("events")), "order_id", "left") \
        .withColumn("last", F.lit(True))
    if some_busy:
        rows = rows.unionByName(_busy_orders(stored, events.join(busy, "order_id", "left_semi")))
    folded = rows.select("order_id", "last", F.aggregate(F.coalesce("events", F.array()), F.col("first"),
                                                         _status_step(F.col("payment_method"))).alias("_s"))
    return folded.select("order_id", "_s.status", "_s.paid_at", "_s.payment_ref", "_s.awb", F.col("_s.restocks").alias("restock_count"),
                         "_s.out", "last")


def settled_orders(replayed: DataFrame) -> DataFrame:
    """The final state of every order."""
    return replayed.where("last").drop("out", "last")


def status_transitions(replayed: DataFrame) -> DataFrame:
    """One row per applied event: order, event, source, from and to status, restock mark."""
    return replayed.select("order_id", F.explode("out").alias("t")).select(
        "order_id", "t.event_id", "t.source", "t.from_status", "t.to_status", "t.restock")


# ---------------------------------------------------------------- restock

def restock(transitions: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units returned to stock per product: every restock of an order returns the quantities of
    its non-add-on lines (twice if restocked twice)."""
    times = transitions.filter("restock").groupBy("order_id").agg(F.count(F.lit(1)).alias("_times"))
    back = order_lines.join(times, "order_id").groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.col("_times")).alias("_units"))
    p = products.select(F.col("id").alias("product_id"), "stock", "is_addon").join(back, "product_id", "left")
    units = F.when(F.col("is_addon"), F.lit(0)).otherwise(F.coalesce("_units", F.lit(0))).cast("bigint")
    return p.select("product_id", units.alias("restocked_units"), (F.col("stock") + units).cast("bigint").alias("stock"))


# ---------------------------------------------------------------- charge requests

CHARGE_LINE = "struct<name:string,code:string,price:decimal(18,2),quantity:int>"


def payment_requests(shop_orders: DataFrame, order_lines: DataFrame, currency: str = "RON") -> DataFrame:
    """A charge request for every pending card order."""
    o = shop_orders.filter((F.col("status") == "pending") & (F.col("payment_method") == "card"))
    lines = order_lines.groupBy(F.col("order_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct(
        "id", "product_name", "product_id", "unit_cents", "quantity"))).alias("_l"))
    o = o.join(lines, "id", "left")
    parts = F.filter(F.split(js_trim("customer_name"), r"\s+"), lambda x: x != "")
    first = F.when(F.size(parts) >= 1, parts[0]).otherwise(F.lit("-"))
    last = F.when(F.size(parts) >= 2, F.array_join(F.slice(parts, 2, 1 << 20), " ")).otherwise(F.lit("-"))
    postcode = F.when(F.coalesce(F.col("ship_postcode"), F.lit("")) == "", F.lit("000000")).otherwise(F.col("ship_postcode"))
    as_line = F.transform(F.coalesce("_l", F.array()), lambda x: F.struct(
        x["product_name"].alias("name"), x["product_id"].cast("string").alias("code"),
        cents_to_lei(x["unit_cents"]).alias("price"), x["quantity"].alias("quantity")))
    return o.select("order_number", first.alias("first_name"), last.alias("last_name"),
                    cents_to_lei("total_cents").alias("amount"), F.lit(currency).alias("currency"),
                    F.col("customer_email").alias("email"), F.col("customer_phone").alias("phone"),
                    F.col("ship_city").alias("city"), F.col("ship_county").alias("county"),
                    F.col("ship_address").alias("address"), postcode.alias("postcode"),
                    as_line.cast(f"array<{CHARGE_LINE}>").alias("lines"))


# ---------------------------------------------------------------- message queue

def _lines_text(lines: Column) -> Column:
    """Receipt lines: '<qty> x <name> — <amount> lei', one per line."""
    return F.array_join(F.transform(lines, lambda x: F.concat(
        x["quantity"].cast("string"), F.lit(" x "), x["product_name"], F.lit(" — "),
        ro_price_label(x["line_cents"]))), "\n")


def _fan_out(triggers: DataFrame, admin_email: str) -> DataFrame:
    """Three messages per trigger: customer email, shop mailbox email, chat."""
    rcpt = F.array(
        F.struct(F.lit("email").alias("channel"), F.col("customer_email").alias("recipient")),
        F.struct(F.lit("email").alias("channel"), F.lit(admin_email).alias("recipient")),
        F.struct(F.lit("chat").alias("channel"), F.lit("chat").alias("recipient")))
    return triggers.select("kind", "source_key", F.explode(rcpt).alias("r"), "subject", "body").select(
        "kind", "source_key", "r.channel", "r.recipient", "subject", "body")


def order_messages(orders: DataFrame, lines: DataFrame, reason: str, admin_email: str) -> DataFrame:
    """Messages for orders (order_id, order_number, customer_email, total_cents) with their lines
    (order_id, product_name, quantity, line_cents, line order)."""
    line = F.when(F.col("line_order").isNotNull(), F.struct("line_order", "product_name", "quantity", "line_cents"))
    # Joined first, so only lines of these orders are gathered.
    o = orders.join(lines, "order_id", "left").groupBy("order_id", "order_number", "customer_email", "total_cents").agg(
        F.array_sort(F.collect_list(line)).alias("_l"))
    subject = F.concat(F.lit("Comanda "), F.col("order_number"), F.lit(" — " + reason))
    body = F.concat_ws("\n", F.concat(F.lit("Comanda "), F.col("order_number")),
                       _lines_text(F.col("_l")),
                       F.concat(F.lit("Total: "), ro_price_label("total_cents")))
    trig = o.select(F.lit("order").alias("kind"), F.col("order_number").alias("source_key"), "customer_email",
                    subject.alias("subject"), body.alias("body"))
    return _fan_out(trig, admin_email)


def lead_messages(leads: DataFrame, admin_email: str) -> DataFrame:
    trig = leads.select(F.lit("lead").alias("kind"), F.col("request_id").cast("string").alias("source_key"),
                        F.col("email").alias("customer_email"),
                        F.concat(F.lit("Cerere de ofertă — "), F.col("name")).alias("subject"),
                        F.concat_ws("\n", F.concat(F.lit("Nume: "), F.col("name")),
                                    F.concat(F.lit("Email: "), F.col("email")),
                                    F.concat(F.lit("Telefon: "), F.coalesce("phone", F.lit("-"))),
                                    F.concat(F.lit("Mesaj: "), F.col("message"))).alias("body"))
    return _fan_out(trig, admin_email)
