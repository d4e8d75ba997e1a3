"""Column expressions for American moneylines, odds search URLs and matchup keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boutframe.functions.text import remove_first, squish, to_integer, trim

ODDS_SITE = "https://odds.example"


def parse_moneyline(text: Column | str) -> Column:
    """Parse a moneyline such as ``+150`` or ``-200`` into an integer."""
    return to_integer(trim(remove_first(text, "+")))


def is_moneyline(price: Column) -> Column:
    """Check whether a price is a valid moneyline. Values strictly between -100 and 100 are invalid."""
    return ~price.between(-99, 99)


def payout(price: Column) -> Column:
    """Return the profit on a winning unit stake at this price."""
    return F.when(price > 0, price / 100).otherwise(F.try_divide(F.lit(-100), price))


def implied_chance(price: Column) -> Column:
    """Return the break-even win probability for a bet at this price."""
    abs_price = F.abs(price.cast("double"))
    return F.when(price > 0, 100.0).otherwise(abs_price) / (abs_price + 100)


def matchup_key(fighter_a: Column | str, fighter_b: Column | str) -> Column:
    """Concatenate both names in side order into a join key, or return null if either is null."""
    return F.concat(fighter_a, F.lit(" "), fighter_b)


def search_url(fighter: Column | str, site: str = ODDS_SITE) -> Column:
    """Build the odds site's search URL for a fighter name."""
    return F.concat(F.lit(f"{site}/search?query="), squish(fighter, "+"))
