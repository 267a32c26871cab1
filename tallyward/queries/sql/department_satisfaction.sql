SELECT department, total_appointments, avg_satisfaction FROM {{department_scorecard}}
