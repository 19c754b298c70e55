"""The shop's own maintenance rules and word lists, as data for the generic rule runners.

Each list is applied in order; later rules see the results of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bloomcart.operators.maintenance import Rule


def _typ() -> Column:
    return F.col("product_type")


def reclassify_rules(as_of: Column) -> list[Rule]:
    """Type clean-up, 'popular' badges for anniversary packages, and tiered creation times
    (newer tiers list first under the 'newest' sort)."""
    return [
        Rule(lambda: _typ() == "Buchet", {"product_type": lambda: F.lit("buchet")}),
        Rule(lambda: _typ() == "folie-holografic", {"product_type": lambda: F.lit("folie-forme")}),
        Rule(lambda: (F.col("category_slug") == "baloane") & _typ().isNull() & F.col("name").startswith("Set baloane"),
             {"product_type": lambda: F.lit("set-baloane")}),
        Rule(lambda: _typ().isin("pachet-1-an", "pachet-18-ani") & F.col("badge").isNull(),
             {"badge": lambda: F.lit("popular"),
              "created_at": lambda: as_of - F.expr("INTERVAL 2 SECONDS")}),
        Rule(lambda: _typ() == "set-baloane", {"created_at": lambda: as_of - F.expr("INTERVAL 2 MINUTES")}),
        Rule(lambda: _typ().isin("folie-cifra", "folie-litera"),
             {"created_at": lambda: as_of - F.expr("INTERVAL 30 MINUTES")}),
        Rule(lambda: _typ() == "baloane-latex", {"created_at": lambda: as_of - F.expr("INTERVAL 2 HOURS")}),
    ]


def _slugs(*values: str) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def addon_rules() -> list[Rule]:
    """Which extras each product offers: helium by balloon type, none for packages, sweets for
    baby showers, exclusions, and the scope of two add-ons (NULL and [] differ)."""
    def none() -> Column:
        return F.lit(None).cast("array<string>")

    return [
        Rule(lambda: _typ().isin("folie-cifra", "folie-litera"), {"addon_slugs": lambda: _slugs("addon-heliu-cifra-mare")}),
        Rule(lambda: _typ() == "baloane-latex", {"addon_slugs": lambda: _slugs("addon-heliu-latex")}),
        Rule(lambda: _typ().startswith("pachet-"), {"addon_slugs": none}),
        Rule(lambda: (F.col("category_slug") == "baloane") & F.array_contains("occasions", "baby-shower"),
             {"addon_slugs": lambda: _slugs("addon-heliu-standard", "addon-bomboane")}),
        Rule(lambda: _typ() == "folie-cifra", {"addon_exclude_slugs": lambda: _slugs("addon-heliu-standard")}),
        Rule(lambda: F.col("slug") == "addon-ursulet", {"addon_scope": lambda: _slugs("florarie")}),
        Rule(lambda: F.col("slug") == "addon-vaza", {"addon_scope": lambda: _slugs()}),
    ]


# Block bases of the flower category's types; any other type, or none, sorts after them.
FLOWER_BLOCK_BASES = {"buchet": 100, "cutie-flori": 300, "cos-flori": 400, "plante": 500}
FLOWER_BLOCK_DEFAULT = 900

# Description clean-up: the stripped sentence, and the helium note latex balloons must carry.
STRIP_COLOUR_NOTE = r"Culorile pot varia ușor față de imagine[^.]*\. ?"
HELIUM_MARKER = "cu heliu"
HELIUM_NOTE = "Le umflăm cu heliu în ziua livrării."

# Diacritics restoration: whole words (any case) to their Romanian spelling, then
# case-sensitive phrase fixes applied in order.
DIACRITICS_WORDS = {
    "lumanare": "lumânare", "lumanari": "lumânări", "si": "și", "in": "în", "apa": "apă",
    "usor": "ușor", "fata": "față", "rigida": "rigidă", "surpriza": "surpriză", "jucaus": "jucăuș",
}
DIACRITICS_PHRASES = [("de masa", "de masă"), ("Cos cu", "Coș cu"), ("Pastrati", "Păstrați")]
