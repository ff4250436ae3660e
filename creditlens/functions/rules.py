"""Rule tables: default parameters of the label, grade and workbook expressions.

These are data, not code paths: every operator that uses one takes it as an
argument, so a caller can swap in its own rules without touching the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LabelRule:
    """Names a metric when a raw label matches any of ``phrases``.

    ``match`` is ``"prefix"`` (label starts with the phrase) or ``"contains"``.
    """

    metric: str
    phrases: tuple[str, ...]
    match: str = "contains"


@dataclass(frozen=True)
class LabelRules:
    """Which raw line-item labels are kept and how each maps to a metric.

    A label is kept when it contains one of ``include`` and is not exactly one
    of ``exclude``; the first matching rule of ``rules`` names its metric.
    Matching is on the label as stored: case-sensitive and untrimmed.
    """

    include: tuple[str, ...]
    exclude: tuple[str, ...]
    rules: tuple[LabelRule, ...]

    @property
    def metrics(self) -> list[str]:
        return [r.metric for r in self.rules]


# Balance-sheet labels: include phrases, exact exclusions and the ordered
# metric rules (the first two match a prefix, the rest anywhere in the label).
BALANCE_SHEET_RULES = LabelRules(
    include=("current asset", "current liabil", "trade creditors", "trade receivables", "trade payables",
             "inventor", "total liabil", "total asset", "total net worth", "propert", "plant & equipment",
             "cash and bank", "retained profits", "share capital"),
    exclude=("non-current assets", "non-current liabilities", "total liabilities & equities",
             "total liabilities and equity", "investment property"),
    rules=(
        LabelRule("current_assets", ("current asset",), "prefix"),
        LabelRule("current_liabilities", ("current liabilities",), "prefix"),
        LabelRule("trade_receivables", ("trade receivables", "trade creditors")),
        LabelRule("trade_payables", ("trade payables",)),
        LabelRule("inventory", ("inventor",)),
        LabelRule("total_liabilities", ("total liabil",)),
        LabelRule("total_assets", ("total asset",)),
        LabelRule("total_net_worth", ("total net worth",)),
        LabelRule("property_plant_equipment", ("propert", "plant & equipment")),
        LabelRule("cash_and_cash_equivalent", ("cash and bank",)),
        LabelRule("retained_earnings", ("retained profits",)),
        LabelRule("share_capital", ("share capital",)),
    ),
)

# Income-statement labels: include phrases and the ordered metric rules, all
# matching anywhere in the label. There are no exclusions.
INCOME_STATEMENT_RULES = LabelRules(
    include=("revenue", "ebit", "ebt", "operating profit", "cost of sales", "depreciation", "gross profit",
             "interest", "net profit", "income taxes"),
    exclude=(),
    rules=(
        LabelRule("revenue", ("revenue",)),
        LabelRule("ebit", ("ebit",)),
        LabelRule("ebt", ("ebt",)),
        LabelRule("operating_profit", ("operating profit",)),
        LabelRule("cost_of_sales", ("cost of sales",)),
        LabelRule("depreciation_and_or_amortisation", ("depreciation",)),
        LabelRule("gross_profit", ("gross profit",)),
        LabelRule("interest_and_taxes", ("interest & taxes", "interest and taxes")),
        LabelRule("interest_expenses", ("interest expenses",)),
        LabelRule("net_profit_or_loss", ("net profit",)),
        LabelRule("taxes", ("income taxes",)),
    ),
)

# Ordinal grade scales: company credit-payment grades 1-6, payment and bureau
# grades 1-8, and the four special bureau grades at 9. Other text scores null.
GRADE_SCORES: dict[str, int] = {
    "STRONG": 1, "GOOD": 2, "FAIR": 3, "MARGINAL": 4, "WEAK": 5, "POOR": 6,
    "AA": 1, "BB": 2, "CC": 3, "DD": 4, "EE": 5, "FF": 6, "GG": 7, "HH": 8,
    "CX": 9, "GX": 9, "HX": 9, "HZ": 9,
}

# Currency rates to SGD; any other currency, including a missing one, is 1.
SGD_RATES: dict[str, str] = {"USD": "1.35"}

# Bank-analysis workbook metric rows: the trimmed sheet label of each of the
# 30 monthly metrics and the column name it is given.
WORKBOOK_METRIC_LABELS: dict[str, str] = {
    "Total No. of Credit Transactions": "total_no_credit_txn",
    "Total Amount of Credit Transactions": "total_amt_credit_txn",
    "Percentage Swing of MoM Deposit": "pct_swing_mom_deposit",
    "Total No. of Debit Transactions": "total_no_debit_txn",
    "Total Amount of Debit Transactions": "total_amt_debit_txn",
    "Total No. of Cash Deposits": "total_no_cash_deposits",
    "Total Amount of Cash Deposits": "total_amt_cash_deposits",
    "% of Cash deposit amt to total credit amt": "pct_cash_deposit_amt_to_total_credit_amt",
    "Total No. of Cash Withdrawals": "total_no_cash_withdrawals",
    "Total Amount of Cash Withdrawals": "total_amt_cash_withdrawals",
    "Total No. of Cheque Deposits": "total_no_cheque_deposits",
    "Total Amount of Cheque Deposits": "total_amt_cheque_deposits",
    "% of Cheque deposit amt to total credit amt": "pct_cheque_deposit_amt_to_total_credit_amt",
    "Total number of Card deposits": "total_no_card_deposits",
    "Total amount of Card deposits": "total_amt_card_deposits",
    "% of Card deposit amt to total credit amt": "pct_card_deposit_amt_to_total_credit_amt",
    "Total No. of Cheque Issues": "total_no_cheque_issues",
    "Total Amount of Cheque Issues": "total_amt_cheque_issues",
    "Total No. of Inward Cheque Bounces": "total_no_inward_cheque_bounces",
    "Total No. of Outward Cheque Bounces": "total_no_outward_cheque_bounces",
    "Total number of Card debits": "total_no_card_debits",
    "Total amount of Card debits": "total_amt_card_debits",
    "Balance as on 1st": "balance_as_on_1st",
    "Balance as on 15th": "balance_as_on_15th",
    "Min EOD Balance": "min_eod_balance",
    "Dates of Min EOD Balance": "dates_of_min_eod_balance",
    "Max EOD Balance": "max_eod_balance",
    "Date of the Max EOD Balance": "dates_of_max_eod_balance",
    "Average EOD Balance": "average_eod_balance",
    "Average Bank Balance": "average_bank_balance",
}

# Output order of the workbook metrics, and how each is treated.
WORKBOOK_AMOUNTS = ("total_amt_credit_txn", "total_amt_debit_txn", "total_amt_cash_deposits",
                    "total_amt_cash_withdrawals", "total_amt_cheque_deposits", "total_amt_cheque_issues",
                    "total_amt_card_deposits", "total_amt_card_debits", "balance_as_on_1st", "balance_as_on_15th",
                    "min_eod_balance", "max_eod_balance", "average_eod_balance", "average_bank_balance")
WORKBOOK_COUNTS = ("total_no_credit_txn", "total_no_debit_txn", "total_no_cash_deposits",
                   "total_no_cash_withdrawals", "total_no_cheque_deposits", "total_no_cheque_issues",
                   "total_no_card_deposits", "total_no_card_debits", "total_no_inward_cheque_bounces",
                   "total_no_outward_cheque_bounces")
WORKBOOK_UNUSED_NUMBERS = ("pct_swing_mom_deposit", "pct_cash_deposit_amt_to_total_credit_amt",
                           "pct_cheque_deposit_amt_to_total_credit_amt", "pct_card_deposit_amt_to_total_credit_amt")
WORKBOOK_TEXT = ("dates_of_min_eod_balance", "dates_of_max_eod_balance")
WORKBOOK_NUMBERS = WORKBOOK_AMOUNTS + WORKBOOK_COUNTS + WORKBOOK_UNUSED_NUMBERS

# Header rows of a workbook: output column and its label in column 2.
WORKBOOK_HEADER_LABELS: dict[str, str] = {
    "holder_name": "Name of the Account Holder",
    "address": "Address",
    "bank_name": "Name of the Bank",
    "account_number": "Account Number",
    "currency": "PAN",
}

# The row label that anchors the metric block of a workbook.
WORKBOOK_ANCHOR_LABEL = "Total No. of Credit Transactions"
