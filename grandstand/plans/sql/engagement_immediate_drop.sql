-- uses: engagement_decay
SELECT * FROM engagement_decay WHERE days_since_last_game <= 10
