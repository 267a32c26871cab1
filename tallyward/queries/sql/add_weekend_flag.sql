SELECT *, isodow(appointment_date) >= 6 AS is_weekend FROM dated_rows
