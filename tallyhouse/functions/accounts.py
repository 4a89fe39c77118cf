"""Constants and column expressions for account numbers, sides and currency codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account side codes are Cyrillic letters. A Latin A looks identical but is not a valid code.
ACTIVE = "\N{CYRILLIC CAPITAL LETTER A}"
PASSIVE = "\N{CYRILLIC CAPITAL LETTER PE}"
# The ruble's numeric codes before and after its redenomination.
RUBLE_CODES = ("810", "643")
LEDGER_CODE_LENGTH = 5
# The ledger account for pending settlements, which is the usual target of manual checks.
SETTLEMENTS_LEDGER = "30233"


def ledger_code(account_number: Column | str = "account_number") -> Column:
    """Extract the ledger account code from the account number's prefix."""
    return F.substring(account_number, 1, LEDGER_CODE_LENGTH)


def side_sign(char_type: str = "char_type") -> Column:
    """Return the sign of a debit's effect on the balance: 1 for active accounts, -1 for passive, otherwise 0."""
    side = F.col(char_type)
    return F.when(side == ACTIVE, 1).when(side == PASSIVE, -1).otherwise(0)


def is_ruble(currency_code: str = "currency_code") -> Column:
    return F.col(currency_code).isin(*RUBLE_CODES)
