SELECT _id, posts, added AS score FROM stored_engagement
