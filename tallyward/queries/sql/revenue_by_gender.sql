SELECT gender, avg(age) AS average_age, sum(final_amount)::DECIMAL(20, 2) AS total_revenue
FROM patients JOIN billing USING (patient_id)
GROUP BY 1
