"""Explicit schemas for all tables. The library never uses schema inference.

There are two data models, which share no IDs. The *flat* model is a single wide, manually
entered appointment table with amounts in rupees. The *star* model consists of patients,
clinicians, appointments, invoices and feedback, with amounts in dollars.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


CLINIC_RAW = schema(
    patient_id=STRING,
    appointment_date=STRING,
    therapist_name=STRING,
    therapist_id=STRING,
    department=STRING,
    appointment_type=STRING,
    patient_age=INT,
    patient_gender=STRING,
    city=STRING,
    session_duration_mins=INT,
    attended=BOOLEAN,
    session_fee=DOUBLE,
    payment_status=STRING,
    satisfaction_score=DOUBLE,
    wait_time_days=INT,
    referral_source=STRING,
)
RAW_COLUMNS = tuple(CLINIC_RAW.names)

DATED_APPOINTMENTS = schema(
    **{field.name: field.dataType for field in CLINIC_RAW} | {"appointment_date": DATE},
    date_fixed_flag=BOOLEAN,
)

CLINIC_DATA = schema(
    DATED_APPOINTMENTS,
    month=STRING,
    month_num=INT,
    year=INT,
    quarter=STRING,
    age_group=STRING,
    revenue=DOUBLE,
    is_weekend=BOOLEAN,
)

UPLOADED_LINES = schema(
    file_name=STRING, line_no=LONG, received_at=TIMESTAMP, line_text=STRING
)

PATIENTS = schema(
    patient_id=STRING,
    patient_name=STRING,
    age=INT,
    gender=STRING,
    home_town=STRING,
    insurance_type=STRING,
    admission_date=DATE,
)

CLINICIANS = schema(
    clinician_id=STRING,
    clinician_name=STRING,
    specialization=STRING,
    qualification=STRING,
    experience_yrs=INT,
    hire_date=DATE,
)

APPOINTMENTS = schema(
    appointment_id=STRING,
    patient_id=STRING,
    clinician_id=STRING,
    appointment_date=DATE,
    duration_min=INT,
    appointment_status=STRING,
    session_type=STRING,
)

INVOICE_DETAILS = schema(
    amount=MONEY,
    discount=MONEY,
    final_amount=MONEY,
    payment_status=STRING,
    payment_mode=STRING,
)

BILLING = schema(
    schema(invoice_id=STRING, appointment_id=STRING, patient_id=STRING),
    INVOICE_DETAILS,
    invoice_date=DATE,
)

BILLING_UPDATES = schema(
    schema(update_id=LONG, changed_at=TIMESTAMP, is_void=BOOLEAN), BILLING
)

FEE_ADJUSTMENTS = schema(
    appointment_id=STRING, adjustment=MONEY, offered_discount=MONEY
)

FEEDBACK = schema(
    patient_id=STRING,
    satisfaction_score=INT,
    improvement_index=INT,
    comment_text=STRING,
)

MASTER = schema(
    APPOINTMENTS,
    PATIENTS[1:],
    CLINICIANS[1:],
    INVOICE_DETAILS,
    month=STRING,
    year=INT,
    revenue=MONEY,
)

STAR_TABLES = {
    "patients": PATIENTS,
    "clinicians": CLINICIANS,
    "appointments": APPOINTMENTS,
    "billing": BILLING,
    "feedback": FEEDBACK,
}

TABLES = {
    "clinic_raw": CLINIC_RAW,
    "clinic_csv_lines": UPLOADED_LINES,
    **STAR_TABLES,
    "billing_updates": BILLING_UPDATES,
    "fee_adjustments": FEE_ADJUSTMENTS,
}
