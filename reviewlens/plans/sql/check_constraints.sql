WITH ${raw_reviews}, ${cleaned_reviews}, ${analyzed_reviews}, ${facts}
SELECT review_id, reasons FROM fk_rows WHERE bank_id IS NOT NULL AND len(reasons) > 0
