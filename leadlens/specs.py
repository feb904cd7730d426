"""Table layouts and category dictionaries for lead and sales data.

A :class:`TableSpec` says, for one kind of table, which columns it has (in file
order), the CSV header of each column, which columns are categories that get
dictionary codes, and which columns become numeric features.  Every operator
takes a spec, so the same code cleans, encodes and featurises leads and sales.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """Layout of one all-string table.

    ``columns`` are in file order and ``headers`` are the matching CSV header
    texts.  ``categories`` are dictionary-coded; ``features`` are the columns
    that make up the numeric feature vector, in vector order.  ``decoders``
    maps each category column to its own reverse dictionary (feature value to
    label).
    """

    name: str
    columns: tuple[str, ...]
    headers: tuple[str, ...]
    key: str
    categories: tuple[str, ...]
    features: tuple[str, ...]
    dictionary: dict[str, str] = field(hash=False)
    decoders: dict[str, dict[float, str]] = field(hash=False)

    @property
    def plain(self) -> tuple[str, ...]:
        """Columns that are not dictionary-coded."""
        return tuple(c for c in self.columns if c not in self.categories)

    @property
    def numeric(self) -> tuple[str, ...]:
        """Feature columns that hold numbers rather than codes."""
        return tuple(c for c in self.features if c not in self.categories)

    def feature_index(self, column: str) -> int:
        return self.features.index(column)


def _decoder(pairs: list[tuple[str, str]]) -> dict[float, str]:
    """Reverse dictionary: the code read as a decimal number gives the label."""
    return {float(code): label for label, code in pairs}


# Lead category labels and their codes, per column, in dictionary order.
# Codes are strings of binary digits; a code is later read as one decimal
# number ("010" is 10.0), so the lowest income band and an unknown label both
# become 0.0.
LEAD_CAMPAIGN_RESPONSE = [("No", "01"), ("yes", "10")]
LEAD_GENDER = [("Male", "01"), ("Female", "10")]
LEAD_RELATIONSHIP_STATUS = [("Single", "001"), ("Married", "010"), ("Divorced", "100")]
LEAD_JOB_LEVEL = [
    ("intern", "00001"),
    ("Entry Level", "00010"),
    ("Manager", "00100"),
    ("Director", "01000"),
    ("Sr. Manager", "10000"),
]
LEAD_FAMILY_INCOME = [
    ("Less than 25,000", "00000"),
    ("25,000 to 34,999", "00001"),
    ("35,000 to 49,999", "00010"),
    ("50,000 to 74,999", "00100"),
    ("75,000 to 99,999", "01000"),
    ("Greater than 100000", "10000"),
]

# Sales category labels and their codes: car model, then colour.
SALES_MODEL = [("sports", "001"), ("Next Gen", "010"), ("200S", "100")]
SALES_COLOUR = [
    ("yellow", "000001"),
    ("Green", "000010"),
    ("Carbon Black", "000100"),
    ("red", "001000"),
    ("white", "010000"),
    ("Blue", "100000"),
]

# Lead columns in file order, with the CSV header of each.  The header of
# time_on_site really has two spaces before "Company".
LEAD_COLUMNS_AND_HEADERS = [
    ("customer_id", "Customer ID"),
    ("first_name", "First Name"),
    ("middle_name", "Middle Name"),
    ("campaign_response", "Campaign Response"),
    ("time_on_site", "Time Spent on  Company Website"),
    ("site_visits", "No of Visits Made to Company Website"),
    ("interest_sports", "Sports- Interest"),
    ("interest_entertainment", "Movies & Entertainment - Interest"),
    ("interest_technology", "Technology-Interest"),
    ("interest_finance", "Finance-Interest"),
    ("interest_politics", "Politics-Interest"),
    ("interest_travel", "Travel-Interest"),
    ("interest_business", "Business- Interest"),
    ("interest_international", "International-Interest"),
    ("age", "Age"),
    ("gender", "Gender"),
    ("relationship_status", "Relationship Status"),
    ("family_size", "Family Size"),
    ("job_level", "Job Level"),
    ("family_income", "Family Income(Pounds)"),
    ("vehicles_owned", "No of Vehicles Owned"),
]

# Sales columns in file order, with the CSV header of each.
SALES_COLUMNS_AND_HEADERS = [
    ("customer_id", "Customer ID"),
    ("sale_ref", "Sale Ref"),
    ("model", "Model"),
    ("colour", "Colour"),
    ("trim_level", "Trim Level"),
    ("engine_litres", "Engine Litres"),
    ("price_band", "Price Band"),
    ("extras_count", "Extras Count"),
]


def _flat(*groups: list[tuple[str, str]]) -> dict[str, str]:
    out: dict[str, str] = {}
    for group in groups:
        out.update(dict(group))
    return out


LEADS = TableSpec(
    name="leads",
    columns=tuple(c for c, _ in LEAD_COLUMNS_AND_HEADERS),
    headers=tuple(h for _, h in LEAD_COLUMNS_AND_HEADERS),
    key="customer_id",
    categories=("campaign_response", "gender", "relationship_status", "job_level", "family_income"),
    features=tuple(c for c, _ in LEAD_COLUMNS_AND_HEADERS[3:]),
    # One shared dictionary serves every lead category column.
    dictionary=_flat(
        LEAD_CAMPAIGN_RESPONSE, LEAD_GENDER, LEAD_RELATIONSHIP_STATUS, LEAD_JOB_LEVEL, LEAD_FAMILY_INCOME
    ),
    decoders={
        "campaign_response": _decoder(LEAD_CAMPAIGN_RESPONSE),
        "gender": _decoder(LEAD_GENDER),
        "relationship_status": _decoder(LEAD_RELATIONSHIP_STATUS),
        "job_level": _decoder(LEAD_JOB_LEVEL),
        "family_income": _decoder(LEAD_FAMILY_INCOME),
    },
)


def sales_spec(numeric: tuple[str, ...] = ("trim_level", "engine_litres", "price_band", "extras_count"),
               headers: tuple[str, ...] | None = None) -> TableSpec:
    """Sales layout: id, sale reference, model, colour, then numeric columns.

    Sales exports differ in their numeric columns, so they are a parameter.
    """
    base = SALES_COLUMNS_AND_HEADERS[:4]
    if headers is None:
        known = dict(SALES_COLUMNS_AND_HEADERS)
        headers = tuple(known.get(c, c) for c in numeric)
    cols = tuple(c for c, _ in base) + tuple(numeric)
    return TableSpec(
        name="sales",
        columns=cols,
        headers=tuple(h for _, h in base) + tuple(headers),
        key="sale_ref",
        categories=("model", "colour"),
        features=("model", "colour") + tuple(numeric),
        dictionary=_flat(SALES_MODEL, SALES_COLOUR),
        decoders={"model": _decoder(SALES_MODEL), "colour": _decoder(SALES_COLOUR)},
    )


SALES = sales_spec()

# Lead category columns in the order their decoded labels are reported.
LEAD_PROFILE = LEADS.categories
