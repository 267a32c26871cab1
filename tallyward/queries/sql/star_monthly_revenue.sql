SELECT month, sum(revenue)::DECIMAL(20, 2) AS revenue FROM master WHERE month IS NOT NULL GROUP BY 1
