SELECT * EXCLUDE (category) FROM ${skill_summaries}
