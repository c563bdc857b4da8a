-- uses: stage_feed
SELECT * FROM stage_feed WHERE asl_normalized IN ('171', '172', '181', '182')
