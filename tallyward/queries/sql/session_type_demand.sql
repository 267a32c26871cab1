SELECT session_type, count(*) AS frequency FROM appointments GROUP BY 1
