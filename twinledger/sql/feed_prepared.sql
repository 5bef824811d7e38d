-- include: _daily_sides
done AS (SELECT 1)
SELECT date, hotelCode, brand, channelName, subChannelName, bookings, roomNights, revenue FROM left_side
