"""Declared schema of the clinic tables: columns, types, keys, checks, references, defaults.

Every job in the library reads these specs instead of hard-coding table layouts, so the
integrity rules, the typed readers and the referential actions all agree on one model.

Conventions
-----------
* Keys are 64-bit (``bigint``); money is ``decimal(10,2)``; timestamps carry no zone
  (``timestamp_ntz``).
* ``patient.date_of_birth`` is declared a date but is delivered as ``yyyy-MM-dd`` text;
  the raw schema keeps it as a string and :mod:`pulsebook.operators.load` conforms it.
* A check rejects a row only when its condition is FALSE; NULL passes.
* Key, unique and enumeration comparisons ignore case but not surrounding spaces.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True
    width: int | None = None  # declared maximum length of a text column, in characters
    default: object = None  # literal default, or NOW for the load time
    has_default: bool = False


@dataclass(frozen=True)
class Enum:
    """ck_* rule: a text column holds one of the listed values (case ignored)."""

    rule: str
    column: str
    values: tuple[str, ...]


@dataclass(frozen=True)
class Reference:
    """A foreign key: child column -> parent key, with its delete action."""

    column: str
    parent: str
    parent_column: str
    on_delete: str = "restrict"  # restrict | cascade | set_null


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique: tuple[str | tuple[str, ...], ...] = ()  # a tuple of columns is unique as a whole
    enums: tuple[Enum, ...] = ()
    references: tuple[Reference, ...] = ()
    generated_key: str | None = None  # auto-numbered key column, if any
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name}.{name}")

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}

    @property
    def defaults(self) -> dict[str, object]:
        return {c.name: c.default for c in self.columns if c.has_default}


NOW = object()  # marker: default is the load time (CURRENT_TIMESTAMP)


def _c(name, dtype, required=True, width=None, **kw):
    if "default" in kw:
        return Column(name, dtype, required, width, kw["default"], True)
    return Column(name, dtype, required, width)


LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()

# Enumerations of the declared ck_* rules, as the schema lists them.
PROVIDER_ROLES = ("CARDIOLOGIST", "NURSE", "TECH", "ADMIN")
PATIENT_SEXES = ("M", "F", "O")
VISIT_TYPES = ("OUTPATIENT", "EMERGENCY", "TELEHEALTH")
VISIT_STATUSES = ("BOOKED", "CANCELLED", "NO_SHOW", "IN_PROGRESS", "COMPLETED")
DIAGNOSIS_ROLES = ("PRIMARY", "SECONDARY", "RULE_OUT")
PROCEDURE_CATEGORIES = ("CONSULT", "ECG", "ECHO", "STRESS_TEST", "HOLTER", "OTHER")
INVOICE_STATUSES = ("OPEN", "PARTIALLY_PAID", "PAID", "VOID")
PAYMENT_METHODS = ("CASH", "CARD", "BANK_TRANSFER", "ONLINE")
PAYER_TYPES = ("PATIENT", "INSURER")
LINE_TYPES = ("PROCEDURE", "OTHER")
PLAN_TYPES = ("PUBLIC", "PRIVATE", "SELF_PAY")

DEPT_CODE_PREFIX = "BHC-"

TABLES: dict[str, TableSpec] = {}


def _register(spec: TableSpec) -> TableSpec:
    TABLES[spec.name] = spec
    return spec


_register(TableSpec(
    "department",
    (
        _c("department_id", LONG),
        _c("dept_code", STR, width=10),
        _c("name", STR, width=120),
        _c("phone", STR, False, 30),
    ),
    primary_key=("department_id",),
    unique=("dept_code", "name"),
    generated_key="department_id",
))

_register(TableSpec(
    "provider",
    (
        _c("provider_id", LONG),
        _c("npi", STR, width=20),
        _c("first_name", STR, width=80),
        _c("last_name", STR, width=80),
        _c("role", STR, width=30),
        _c("phone", STR, False, 30),
        _c("email", STR, False, 120),
        _c("active", BOOL, default=True),
    ),
    primary_key=("provider_id",),
    unique=("npi",),
    enums=(Enum("ck_provider_role", "role", PROVIDER_ROLES),),
    generated_key="provider_id",
))

_register(TableSpec(
    "patient",
    (
        _c("patient_id", LONG),
        _c("mrn", STR, width=30),
        _c("first_name", STR, width=80),
        _c("last_name", STR, width=80),
        _c("date_of_birth", STR),  # delivered as yyyy-MM-dd text; conformed to a date on load
        _c("sex", STR, width=1),
        _c("phone", STR, False, 30),
        _c("email", STR, False, 120),
        _c("created_at", TS, default=NOW),
    ),
    primary_key=("patient_id",),
    unique=("mrn",),
    enums=(Enum("ck_patient_sex", "sex", PATIENT_SEXES),),
    generated_key="patient_id",
))

_register(TableSpec(
    "insurance_coverage",
    (
        _c("patient_id", LONG),
        _c("plan_id", LONG),
        _c("member_id", STR, width=60),
        _c("start_date", DATE),
        _c("end_date", DATE, False),
        _c("is_primary", BOOL, default=False),
    ),
    primary_key=("patient_id", "plan_id", "member_id", "start_date"),
    references=(Reference("patient_id", "patient", "patient_id", "cascade"),),
))

_register(TableSpec(
    "clinical_visit",
    (
        _c("visit_id", LONG),
        _c("patient_id", LONG),
        _c("provider_id", LONG),
        _c("department_id", LONG),
        _c("scheduled_start", TS, False),
        _c("scheduled_end", TS, False),
        _c("visit_start", TS),
        _c("visit_end", TS, False),
        _c("visit_type", STR, width=30),
        _c("visit_status", STR, width=20, default="COMPLETED"),
        _c("chief_complaint", STR, False, 200),
        _c("notes", STR, False),
    ),
    primary_key=("visit_id",),
    enums=(
        Enum("ck_visit_type", "visit_type", VISIT_TYPES),
        Enum("ck_visit_status", "visit_status", VISIT_STATUSES),
    ),
    references=(
        Reference("patient_id", "patient", "patient_id"),
        Reference("provider_id", "provider", "provider_id"),
        Reference("department_id", "department", "department_id"),
    ),
    generated_key="visit_id",
))

_register(TableSpec(
    "visit_vitals",
    (
        _c("visit_id", LONG),
        _c("systolic_bp", SHORT, False),
        _c("diastolic_bp", SHORT, False),
        _c("heart_rate_bpm", SHORT, False),
        _c("recorded_at", TS, default=NOW),
    ),
    primary_key=("visit_id",),
    references=(Reference("visit_id", "clinical_visit", "visit_id", "cascade"),),
))

_register(TableSpec(
    "diagnosis",
    (
        _c("diagnosis_id", LONG),
        _c("icd10_code", STR, width=10),
        _c("name", STR, width=200),
    ),
    primary_key=("diagnosis_id",),
    unique=("icd10_code",),
    generated_key="diagnosis_id",
))

_register(TableSpec(
    "visit_diagnosis",
    (
        _c("visit_id", LONG),
        _c("diagnosis_id", LONG),
        _c("diagnosis_role", STR, width=20, default="SECONDARY"),
        _c("recorded_at", TS, default=NOW),
    ),
    primary_key=("visit_id", "diagnosis_id"),
    enums=(Enum("ck_diagnosis_role", "diagnosis_role", DIAGNOSIS_ROLES),),
    references=(
        Reference("visit_id", "clinical_visit", "visit_id", "cascade"),
        Reference("diagnosis_id", "diagnosis", "diagnosis_id"),
    ),
))

_register(TableSpec(
    "procedure_master",
    (
        _c("procedure_id", LONG),
        _c("proc_code", STR, width=12),
        _c("name", STR, width=200),
        _c("category", STR, width=30),
        _c("base_price", MONEY, default=0),
    ),
    primary_key=("procedure_id",),
    unique=("proc_code",),
    enums=(Enum("ck_proc_category", "category", PROCEDURE_CATEGORIES),),
    generated_key="procedure_id",
))

_register(TableSpec(
    "visit_procedure",
    (
        _c("visit_id", LONG),
        _c("procedure_id", LONG),
        _c("performed_at", TS, default=NOW),
        _c("quantity", INT, default=1),
        _c("unit_price", MONEY, default=0),
    ),
    primary_key=("visit_id", "procedure_id", "performed_at"),
    references=(
        Reference("visit_id", "clinical_visit", "visit_id", "cascade"),
        Reference("procedure_id", "procedure_master", "procedure_id"),
    ),
))

_register(TableSpec(
    "invoice",
    (
        _c("invoice_id", LONG),
        _c("visit_id", LONG),
        _c("issued_at", TS, default=NOW),
        _c("invoice_status", STR, width=20, default="OPEN"),
        _c("total_amount", MONEY, default=0),
        _c("paid_amount", MONEY, default=0),
        _c("paid_at", TS, False),
        _c("payment_method", STR, False, 20),
        _c("payer_type", STR, False, 20),
    ),
    primary_key=("invoice_id",),
    unique=("visit_id",),
    enums=(
        Enum("ck_invoice_status", "invoice_status", INVOICE_STATUSES),
        Enum("ck_payment_method", "payment_method", PAYMENT_METHODS),
        Enum("ck_payer_type", "payer_type", PAYER_TYPES),
    ),
    references=(Reference("visit_id", "clinical_visit", "visit_id"),),
    generated_key="invoice_id",
))

_register(TableSpec(
    "invoice_line",
    (
        _c("invoice_line_id", LONG),
        _c("invoice_id", LONG),
        _c("line_type", STR, width=20, default="PROCEDURE"),
        _c("description", STR, width=200),
        _c("quantity", INT, default=1),
        _c("unit_price", MONEY),
        _c("procedure_id", LONG, False),
    ),
    primary_key=("invoice_line_id",),
    enums=(Enum("ck_line_type", "line_type", LINE_TYPES),),
    references=(
        Reference("invoice_id", "invoice", "invoice_id", "cascade"),
        Reference("procedure_id", "procedure_master", "procedure_id", "set_null"),
    ),
    generated_key="invoice_line_id",
))

# Load order: every parent comes before its children.
TABLE_NAMES: tuple[str, ...] = tuple(TABLES)

# Kept by the staff office and the insurers, and not part of a clinic load.
OUTSIDE_TABLES: dict[str, TableSpec] = {t.name: t for t in (
    TableSpec(
        "staff_assignment",
        (_c("provider_id", LONG), _c("department_id", LONG), _c("start_date", DATE), _c("end_date", DATE, False)),
        primary_key=("provider_id", "department_id", "start_date"),
        references=(Reference("provider_id", "provider", "provider_id"),
                    Reference("department_id", "department", "department_id")),
    ),
    TableSpec(
        "insurance_plan",
        (_c("plan_id", LONG), _c("payer_name", STR, width=120), _c("plan_name", STR, width=120),
         _c("plan_type", STR, width=30)),
        primary_key=("plan_id",),
        unique=(("payer_name", "plan_name"),),
        enums=(Enum("ck_plan_type", "plan_type", PLAN_TYPES),),
        generated_key="plan_id",
    ),
)}


def spec(name: str) -> TableSpec:
    return TABLES[name] if name in TABLES else OUTSIDE_TABLES[name]


def children_of(parent: str) -> list[tuple[str, Reference]]:
    """Every (child table, reference) pointing at ``parent``."""
    out = []
    for t in TABLES.values():
        for r in t.references:
            if r.parent == parent:
                out.append((t.name, r))
    return out
