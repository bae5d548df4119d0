"""Labels parsed from category and shop names, or assigned by rules. Text is never trimmed or case-folded."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, split_part, when

# Category names have the format "<main> - <sub>"; shop names have the format "<city> <name>".
CATEGORY_SEPARATOR = " - "
CITY_SEPARATOR = " "


def main_category(name: Column | str) -> Column:
    """Return the category name up to the first separator, or the full name if there is no separator."""
    return split_part(name, lit(CATEGORY_SEPARATOR), lit(1))


def sub_category(name: Column | str) -> Column:
    """Return only the second part of the category name, or an empty string if there is no separator."""
    return split_part(name, lit(CATEGORY_SEPARATOR), lit(2))


def city(shop_name: Column | str) -> Column:
    """Return the shop name up to the first space, or the full name if there is no space."""
    return split_part(shop_name, lit(CITY_SEPARATOR), lit(1))


def first_match(rules: Mapping[str, Column], otherwise: str) -> Column:
    """Return the name of the first matching rule, falling back to ``otherwise``. Null conditions do not match."""
    (name, condition), *remaining_rules = rules.items()
    label = when(condition, name)
    for name, condition in remaining_rules:
        label = label.when(condition, name)
    return label.otherwise(otherwise)
