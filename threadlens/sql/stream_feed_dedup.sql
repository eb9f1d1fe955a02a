-- Each distinct comment feed row once.
SELECT DISTINCT * FROM comment_feed
