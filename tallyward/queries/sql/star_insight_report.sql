FROM {{star_insight_facts}}
