WITH ${banked_reviews}, ${crosstab}
SELECT bank, negative, neutral, positive FROM crosstab
