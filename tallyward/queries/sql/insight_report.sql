FROM {{insight_facts}}
