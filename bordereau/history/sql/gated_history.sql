-- uses: gate_deliveries, fact_rows
SELECT * FROM fact_rows
WHERE delivery_id IN (SELECT delivery_id FROM gate_deliveries WHERE publishable)
