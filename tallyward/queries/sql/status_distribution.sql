SELECT appointment_status, count(*) AS appointment_count,
    round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS percentage
FROM appointments
GROUP BY 1
