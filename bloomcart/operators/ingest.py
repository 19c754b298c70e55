"""Ingest checks: checkout requests, quote requests, product feed rows and back-office order
edits, plus the stored-table constraint audit.

Checks never raise on bad data: every row comes out with a status and the dotted paths of its
failing fields, so invalid rows can be quarantined with their reasons. All rules are column
expressions evaluated in one projection; repeats are removed by key before checking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomcart.functions.money import PLAIN_DECIMAL_RE, lei_to_cents_half_up
from bloomcart.functions.rules import (calendar_date, concat_errors, failing_paths, matches_fully,
                                       optional_date_fails, optional_text, required_text, text_flag)
from bloomcart.functions.text import blank_to_null, is_blank, js_trim, to_number, utf16_len
from bloomcart.sources.schemas import BILLING_TYPES, ORDER_STATUSES, PAYMENT_METHODS

EMAIL_RE = r"[^@\s]+@[^@\s]+\.[^@\s]+"
PHONE_CHARS_RE = r"[0-9+().\s-]"
CUI_RE = r"(?i)^(RO)?\s?\d{2,10}\z"
MAX_ITEMS = 50


def email_fails(c) -> Column:
    t = js_trim(c)
    return F.col(c).isNull() | ~matches_fully(t, EMAIL_RE) | (utf16_len(t) > 160)


# ---------------------------------------------------------------- checkout requests

def _item_errors(items: str = "items") -> Column:
    """Paths of failing items: the list itself (missing, empty, over 50) and its elements."""
    arr = F.col(items)
    list_fails = arr.isNull() | (F.size(arr) < 1) | (F.size(arr) > MAX_ITEMS)

    def per_item(x, i):
        idx = i.cast("string")
        return F.filter(F.array(
            F.when(x.isNull(), F.concat(F.lit("items."), idx)),
            F.when(x.isNotNull() & F.coalesce(x["productId"] <= 0, F.lit(True)),
                   F.concat(F.lit("items."), idx, F.lit(".productId"))),
            F.when(x.isNotNull() & F.coalesce(~x["quantity"].between(1, 99), F.lit(True)),
                   F.concat(F.lit("items."), idx, F.lit(".quantity")))), lambda e: e.isNotNull())

    per = F.flatten(F.transform(F.coalesce(arr, F.array()), per_item))
    return F.when(list_fails, F.concat(F.array(F.lit("items")), per)).otherwise(per)


REQUEST_TEXT = ("customer.name", "customer.email", "customer.phone", "shipping.county", "shipping.city",
                "shipping.address", "shipping.postcode", "billingType", "company.name", "company.cui",
                "company.regCom", "company.address", "paymentMethod", "notes", "giftMessage", "deliveryDate",
                "deliverySlot")


def _t(path: str) -> str:
    return "_t_" + path.replace(".", "_")


def _n(path: str) -> str:
    return "_n_" + path.replace(".", "_")


def with_trimmed(df: DataFrame, paths: tuple[str, ...], untrimmed: tuple[str, ...] = ()) -> DataFrame:
    """Add each field trimmed (``_t_<path>``) and its UTF-16 length (``_n_<path>``) once, so the
    rules below read them instead of re-trimming the same text in every check."""
    trimmed = df.withColumns({_t(p): js_trim(p) for p in paths})
    lengths = {_n(p): utf16_len(_t(p)) for p in paths}
    lengths.update({_n(p): utf16_len(p) for p in untrimmed})
    return trimmed.withColumns(lengths)


def _req(path: str, lo: int, hi: int) -> Column:
    return F.col(path).isNull() | (F.col(_n(path)) < lo) | (F.col(_n(path)) > hi)


def _opt(path: str, hi: int) -> Column:
    return F.col(path).isNotNull() & (F.col(_n(path)) > hi)


def _email(path: str) -> Column:
    return F.col(path).isNull() | ~matches_fully(F.col(_t(path)), EMAIL_RE) | (F.col(_n(path)) > 160)


def order_request_errors() -> Column:
    """Failing field paths of a checkout request prepared by ``with_trimmed``, in form order."""
    billing = F.coalesce(F.when(F.col(_t("billingType")) != "", F.col(_t("billingType"))), F.lit("person"))
    company = billing == "company"
    date_text = F.col(_t("deliveryDate"))
    head = failing_paths([
        ("customer.name", _req("customer.name", 2, 120)),
        ("customer.email", _email("customer.email")),
        ("customer.phone", _req("customer.phone", 6, 25) |
         ~matches_fully(F.col(_t("customer.phone")), PHONE_CHARS_RE + "+")),
        ("shipping.county", _req("shipping.county", 2, 60)),
        ("shipping.city", _req("shipping.city", 2, 80)),
        ("shipping.address", _req("shipping.address", 4, 240)),
        ("shipping.postcode", _opt("shipping.postcode", 12)),
        ("billingType", ~billing.isin(*BILLING_TYPES)),
        ("company.name", _opt("company.name", 160)),
        ("company.cui", _opt("company.cui", 20)),
        ("company.regCom", _opt("company.regCom", 40)),
        ("company.address", _opt("company.address", 240)),
        ("paymentMethod", F.coalesce(~F.col(_t("paymentMethod")).isin(*PAYMENT_METHODS), F.lit(True))),
        ("notes", _opt("notes", 500)),
        ("giftMessage", _opt("giftMessage", 300)),
        ("deliveryDate", (date_text != "") & calendar_date(date_text).isNull()),
        ("deliverySlot", _opt("deliverySlot", 40)),
        ("website", _opt("website", 200)),
    ])
    tail = failing_paths([
        ("acceptTerms", ~F.coalesce(F.col("acceptTerms"), F.lit(False))),
        ("company.name", company & (F.col("company.name").isNull() | ~F.col(_n("company.name")).between(2, 160))),
        ("company.cui", company & (F.col("company.cui").isNull() | ~F.col(_t("company.cui")).rlike(CUI_RE))),
    ])
    return concat_errors(head, _item_errors(), tail)


def check_order_requests(requests: DataFrame) -> DataFrame:
    """Errors and status of every request row (no de-duplication; stream-safe)."""
    prepared = with_trimmed(requests, REQUEST_TEXT, ("website",))
    checked = prepared.withColumn("errors", order_request_errors())
    status = (F.when(F.size("errors") > 0, F.lit("invalid"))
              .when(F.coalesce(F.col("website") != "", F.lit(False)), F.lit("spam"))
              .otherwise(F.lit("valid")))
    return checked.withColumn("status", status).drop(*[c for c in checked.columns if c.startswith(("_t_", "_n_"))])


def validate_orders(order_requests: DataFrame) -> DataFrame:
    """One row per distinct request: status 'valid', 'invalid' (with errors) or 'spam'.

    Spam is a valid request whose hidden ``website`` field is non-empty (spaces count)."""
    return check_order_requests(order_requests.dropDuplicates(["request_id"]))


# ---------------------------------------------------------------- quote requests

def lead_errors() -> Column:
    return failing_paths([
        ("name", required_text("name", 2, 120)),
        ("email", email_fails("email")),
        ("phone", optional_text("phone", 25) | (F.col("phone").isNotNull() &
                                                ~matches_fully(js_trim("phone"), PHONE_CHARS_RE + "*"))),
        ("eventDate", optional_date_fails("eventDate")),
        ("eventType", optional_text("eventType", 60)),
        ("message", optional_text("message", 2000)),
        ("website", optional_text("website", 200, trim=False)),
    ])


def check_leads(lead_requests: DataFrame) -> DataFrame:
    """Every distinct quote request with status 'valid', 'invalid' or 'spam' and its errors."""
    r = lead_requests.dropDuplicates(["request_id"]).withColumn("errors", lead_errors())
    status = (F.when(F.size("errors") > 0, F.lit("invalid"))
              .when(F.coalesce(F.col("website") != "", F.lit(False)), F.lit("spam"))
              .otherwise(F.lit("valid")))
    return r.withColumn("status", status)


def leads_from_checked(checked: DataFrame) -> DataFrame:
    """Stored lead rows (status 'new') from checked requests; spam and invalid ones are dropped."""
    v = checked.filter(F.col("status") == "valid")
    return v.select(
        "request_id", js_trim("name").alias("name"), js_trim("email").alias("email"),
        blank_to_null("phone").alias("phone"), calendar_date("eventDate").alias("event_date"),
        blank_to_null("eventType").alias("event_type"),
        F.coalesce(js_trim("message"), F.lit("")).alias("message"),
        F.lit("new").alias("status"), F.col("ts").alias("created_at"))


def ingest_leads(lead_requests: DataFrame) -> DataFrame:
    """Valid, non-spam quote requests as stored leads with status 'new'."""
    return leads_from_checked(check_leads(lead_requests))


# ---------------------------------------------------------------- product feed

TAG_FIELDS = (("occasions", "occasions"), ("colors", "colors"), ("addonScope", "addon_scope"),
              ("addonSlugs", "addon_slugs"), ("addonExcludeSlugs", "addon_exclude_slugs"))
BADGES = ("nou", "reducere", "popular")


def _number(c) -> Column:
    return to_number(c)


def _whole(c, lo: int, hi: int) -> Column:
    """True when the text is a whole number within ``lo..hi``."""
    d = _number(c)
    return d.isNotNull() & (d == F.floor(d)) & d.between(lo, hi)


def _tags(c) -> tuple[Column, Column]:
    """(failing?, distinct items in first-seen order) of a CSV tag field; blank gives []."""
    items = F.transform(F.split(F.coalesce(js_trim(c), F.lit("")), ","), lambda x: js_trim(x))
    blank = is_blank(c)
    bad = (F.exists(items, lambda x: (utf16_len(x) < 1) | (utf16_len(x) > 40)) | (F.size(items) > 20))
    return (~blank & bad), F.when(blank, F.array().cast("array<string>")).otherwise(F.array_distinct(items))


def normalize_product_feed(product_feed: DataFrame) -> DataFrame:
    """Checked, typed catalog values of every distinct feed row (see the module doc).

    Prices are lei text with a decimal point, converted to cents half up; CSV tags become
    distinct arrays in first-seen order; text flags become booleans."""
    f = product_feed.dropDuplicates(["seq"])
    price = F.when(js_trim("price").rlike(PLAIN_DECIMAL_RE), _number("price"))
    old_blank = is_blank("oldPrice")
    old = F.when(js_trim("oldPrice").rlike(PLAIN_DECIMAL_RE), _number("oldPrice"))
    old_value = F.when(old_blank | (old == 0), F.lit(None).cast("double")).otherwise(old)
    tags = {out: _tags(src) for src, out in TAG_FIELDS}
    images = F.coalesce(F.col("images"), F.array().cast("array<string>"))
    errors = failing_paths([
        ("name", required_text(blank_to_null("name"), 2, 160)),
        ("description", optional_text("description", 4000)),
        ("categoryId", ~_whole("categoryId", 1, 10**18)),
        ("price", price.isNull() | ~price.between(0, 1_000_000)),
        ("oldPrice", ~old_blank & (old.isNull() | ~old.between(0, 1_000_000))),
        ("stock", ~is_blank("stock") & ~_whole("stock", 0, 1_000_000)),
        ("badge", ~is_blank("badge") & ~js_trim("badge").isin(*BADGES)),
        ("occasions", tags["occasions"][0]),
        ("colors", tags["colors"][0]),
        ("images", F.size(images) > 12),
        ("addonScope", tags["addon_scope"][0]),
        ("addonSlugs", tags["addon_slugs"][0]),
        ("addonExcludeSlugs", tags["addon_exclude_slugs"][0]),
        ("oldPrice", old_value.isNotNull() & price.isNotNull() & (old_value <= price)),
    ])
    checked = f.withColumn("errors", F.array_distinct(errors))
    ok = F.size("errors") == 0

    def keep(c: Column, name: str) -> Column:
        return F.when(ok, c).alias(name)

    return checked.select(
        "seq", ok.alias("valid"), "errors", F.col("product_id").cast("bigint").alias("product_id"),
        keep(js_trim("name"), "name"), keep(blank_to_null("slug"), "slug"),
        keep(F.coalesce(js_trim("description"), F.lit("")), "description"),
        keep(_number("categoryId").cast("bigint"), "category_id"),
        keep(blank_to_null("productType"), "product_type"),
        keep(lei_to_cents_half_up(price), "price_cents"),
        keep(lei_to_cents_half_up(old_value), "old_price_cents"),
        keep(F.coalesce(_number("stock").cast("int"), F.lit(0)), "stock"),
        keep(blank_to_null("badge"), "badge"),
        keep(tags["occasions"][1], "occasions"), keep(tags["colors"][1], "colors"),
        keep(images, "images"),
        keep(F.when(is_blank("isActive"), F.lit(True)).otherwise(text_flag("isActive")), "is_active"),
        keep(F.when(is_blank("isAddon"), F.lit(False)).otherwise(text_flag("isAddon")), "is_addon"),
        keep(tags["addon_scope"][1], "addon_scope"), keep(tags["addon_slugs"][1], "addon_slugs"),
        keep(tags["addon_exclude_slugs"][1], "addon_exclude_slugs"))


# ---------------------------------------------------------------- back-office order edits

def admin_change_valid() -> Column:
    """Valid when the status is NULL or a known status (exact), the trimmed AWB is NULL or at
    most 60 characters, and not both are NULL. A blank AWB is valid and means clear."""
    valid = ((F.col("status").isNull() | F.col("status").isin(*ORDER_STATUSES)) &
             (F.col("awb").isNull() | (utf16_len(js_trim("awb")) <= 60)) &
             (F.col("status").isNotNull() | F.col("awb").isNotNull()))
    return F.coalesce(valid, F.lit(False))


def validate_admin_changes(admin_events: DataFrame) -> DataFrame:
    """One checked row per back-office order edit (see ``admin_change_valid``)."""
    e = admin_events.dropDuplicates(["event_id"])
    awb = js_trim("awb")
    valid = admin_change_valid()
    return e.select("event_id", valid.alias("valid"),
                    F.when(valid, F.col("status")).alias("status"),
                    F.when(valid, awb).alias("awb"))
