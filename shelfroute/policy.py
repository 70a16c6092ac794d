"""The library's lending terms and the codes used in its tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# loans.loan_type
LOAN = "L"
RESERVATION = "R"

# users.user_type
PERSON = "P"
INSTITUTION = "L"

# copies.copy_condition: new, good, worn, very worn, deteriorated
COPY_CONDITIONS = ("N", "G", "W", "V", "D")
DETERIORATED = "D"

# Export date of the stored tables. Jobs never read the system clock: those that need the current
# date take a ``today`` parameter that defaults to this value.
EXPORT_DAY = date(2025, 3, 3)


@dataclass(frozen=True)
class LoanTerms:
    """The per-user borrowing quota and the loan period."""

    quota: int = 2
    loan_days: int = 14
    # By default, a ban or a full quota only produces a warning on a reservation.
    strict_reservations: bool = False


STANDARD_TERMS = LoanTerms()
