-- Catalogue rows rated exactly Everyone.
SELECT app, category, rating, reviews, size, installs, type, price, content_rating, genres, last_updated, current_ver, android_ver FROM store_apps WHERE content_rating = 'Everyone'
