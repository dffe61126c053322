WITH ${raw_reviews}, ${cleaned_reviews}, ${analyzed_reviews}, ${facts}
SELECT 'unmatched_bank' AS outcome, (SELECT count(*) FROM fk_rows WHERE bank_id IS NULL)::BIGINT AS rows
UNION ALL SELECT 'rejected', (SELECT count(*) FROM fk_rows WHERE bank_id IS NOT NULL AND len(reasons) > 0)::BIGINT
UNION ALL SELECT 'skipped', ((SELECT count(*) FROM fact_rows) - (SELECT count(*) FROM inserted))::BIGINT
UNION ALL SELECT 'inserted', (SELECT count(*) FROM inserted)::BIGINT
