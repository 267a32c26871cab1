SELECT *, if(payment_status = 'Paid', session_fee, 0) AS revenue FROM {{raw_without_nan}}
