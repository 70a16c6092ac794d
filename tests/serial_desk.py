"""Sequential reference implementation of the desk rules, used to verify the request replay."""

from collections import defaultdict
from datetime import datetime, time, timedelta, timezone

from shelfroute.plans.loading.sql import CLEAN_FEEDS
from shelfroute.policy import STANDARD_TERMS
from tests.support import query, records, rows


class SerialDesk:
    def __init__(
        self, data_dir, kinds=("checkout", "reserve", "return"), terms=STANDARD_TERMS
    ):
        def fetch_records(sql):
            return records(query(data_dir, sql))

        self.terms = terms
        self.period = timedelta(days=terms.loan_days)
        self.users = {
            row["user_id"]: row for row in fetch_records("FROM library_users")
        }
        self.isbn_of = dict(rows(query(data_dir, _COPIES_IN_SERVICE_SQL)))
        self.posts = set(
            rows(query(data_dir, "SELECT signature, user_id, stopdate FROM posts"))
        )
        self.visits = set(rows(query(data_dir, f"WITH {CLEAN_FEEDS} FROM visits")))
        self.loans = []
        self.by_copy = defaultdict(list)
        self.by_user = defaultdict(list)
        for row in fetch_records("FROM loans"):
            self.store(row)
        actions = {
            "checkout": self.check_out,
            "reserve": self.reserve,
            "return": self.give_back,
        }
        self.actions = actions
        self.decisions = [
            {
                "request_id": request["request_id"],
                "kind": kind,
                **actions[kind](request),
            }
            for request in fetch_records(
                "SELECT DISTINCT * FROM desk_requests ORDER BY request_id"
            )
            if (kind := request["kind"]) in kinds
        ]

    def report(self, *columns):
        return [
            tuple(decision.get(name) for name in columns) for decision in self.decisions
        ]

    def loan_rows(self):
        return [tuple(row.values()) for row in self.loans]

    def check_out(self, request):
        user = self.users.get(request["user_id"])
        signature = request["signature"]
        today = _day(request)
        if not user:
            return {"outcome": "unknown_user"}
        reservation = next(
            (
                row
                for row in self.open_rows(signature)
                if (row["user_id"], row["stopdate"]) == (user["user_id"], today)
                and row["loan_type"] == "R"
            ),
            None,
        )
        eligibility_checks = {
            "unavailable": self.is_blocked(signature, today, {"L"}),
            "quota": self.is_at_quota(user),
            "banned": _is_banned(user, today),
            "deregistered": signature not in self.isbn_of,
        }
        stopdate = today + self.period
        rejection_reason = _first_matching_label(
            {
                **({} if reservation else eligibility_checks),
                **self.table_rules(signature, user, stopdate),
                "has_post": reservation
                and (signature, user["user_id"], today) in self.posts,
            }
        )
        if rejection_reason:
            return {"outcome": rejection_reason}
        if reservation:
            location = {"town": user["town"], "province": user["province"]}
            reservation.update(location, loan_type="L", stopdate=stopdate)
        else:
            self.add(signature, user, stopdate, "L")
        return {
            "outcome": "converted" if reservation else "loaned",
            "stopdate": stopdate,
        }

    def reserve(self, request):
        user = self.users.get(request["user_id"])
        pickup_date = request["pickup_date"]
        if not user:
            return {
                "outcome": "unknown_user",
                "warn_banned": False,
                "warn_quota": False,
            }
        banned = _is_banned(user, _day(request))
        at_quota = self.is_at_quota(user)
        signature = min(
            (
                signature
                for signature, isbn in self.isbn_of.items()
                if isbn == request["isbn"]
                and not (
                    pickup_date and self.is_blocked(signature, pickup_date, {"L", "R"})
                )
            ),
            default=None,
        )
        rejection_reason = _first_matching_label(
            {
                "banned": banned and self.terms.strict_reservations,
                "quota": at_quota and self.terms.strict_reservations,
                "no_copy": signature is None,
                "no_date": pickup_date is None,
                **self.table_rules(signature, user, pickup_date),
            }
        )
        warnings = {"warn_banned": banned, "warn_quota": at_quota}
        if rejection_reason:
            return {"outcome": rejection_reason, **warnings}
        self.add(signature, user, pickup_date, "R")
        return {"outcome": "reserved", "signature": signature, **warnings}

    def give_back(self, request):
        open_loans = self.open_rows(request["signature"])
        if len(open_loans) != 1:
            return {"outcome": "ambiguous" if open_loans else "nothing_open"}
        (row,) = open_loans
        stopdate_start = datetime.combine(row["stopdate"], time(), timezone.utc)
        rejection_reason = _first_matching_label(
            {
                "unknown_user": row["user_id"] not in self.users,
                "before_stopdate": request["requested_at"] <= stopdate_start,
            }
        )
        if not rejection_reason:
            row["returned_at"] = request["requested_at"]
        loan_details = {"holder_id": row["user_id"], "stopdate": row["stopdate"]}
        return {"outcome": rejection_reason or "returned", **loan_details}

    def open_rows(self, signature):
        return [row for row in self.by_copy[signature] if row["returned_at"] is None]

    def is_blocked(self, signature, start_date, loan_types):
        return any(
            row["loan_type"] in loan_types
            and start_date <= row["stopdate"] <= start_date + self.period
            for row in self.open_rows(signature)
        )

    def is_at_quota(self, user):
        open_loans = [
            row
            for row in self.by_user[user["user_id"]]
            if row["returned_at"] is None and row["loan_type"] in {"L", "R"}
        ]
        return len(open_loans) >= self.terms.quota

    def table_rules(self, signature, user, stopdate):
        existing_keys = [
            (row["user_id"], row["stopdate"]) for row in self.by_copy[signature]
        ]
        return {
            "duplicate_key": (user["user_id"], stopdate) in existing_keys,
            "no_service": (user["town"], user["province"], stopdate) not in self.visits,
        }

    def add(self, signature, user, stopdate, loan_type):
        key = {"signature": signature, "user_id": user["user_id"], "stopdate": stopdate}
        location = {"town": user["town"], "province": user["province"]}
        self.store(
            {
                **key,
                **location,
                "loan_type": loan_type,
                "loan_minute": 0,
                "returned_at": None,
            }
        )

    def store(self, row):
        self.loans.append(row)
        self.by_copy[row["signature"]].append(row)
        self.by_user[row["user_id"]].append(row)


_COPIES_IN_SERVICE_SQL = "SELECT signature, isbn FROM copies WHERE deregistered IS NULL"


def _day(request):
    return request["requested_at"].astimezone(timezone.utc).date()


def _is_banned(user, today):
    return user["ban_up2"] is not None and user["ban_up2"] >= today


def _first_matching_label(conditions):
    return next((label for label, is_met in conditions.items() if is_met), None)
